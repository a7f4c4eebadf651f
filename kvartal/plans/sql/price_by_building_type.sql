-- uses: clean_listings
-- Box statistics of sale price per building type.
WITH v AS (SELECT building_type, price_usd AS x FROM sales WHERE building_type IS NOT NULL AND price_usd IS NOT NULL),
q AS (SELECT building_type, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY building_type)
SELECT q.building_type, q.n, q.q1 AS q1, q.median, q.q3 AS q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
FROM v JOIN q USING (building_type)
GROUP BY q.building_type, q.n, q.q1, q.median, q.q3
