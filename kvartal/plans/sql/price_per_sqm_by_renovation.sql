-- uses: clean_listings
-- Box statistics of price per m2 per renovation class.
WITH v AS (SELECT renovation, price_per_sqr AS x FROM sales WHERE renovation IS NOT NULL AND price_per_sqr IS NOT NULL),
q AS (SELECT renovation, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY renovation)
SELECT q.renovation, q.n, q.q1 AS q1, q.median, q.q3 AS q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
FROM v JOIN q USING (renovation)
GROUP BY q.renovation, q.n, q.q1, q.median, q.q3
