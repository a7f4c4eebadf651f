-- uses: clean_listings
-- Box statistics of sale price for one to three rooms.
WITH v AS (SELECT rooms, price_usd AS x FROM sales WHERE rooms IN (1, 2, 3) AND price_usd IS NOT NULL),
q AS (SELECT rooms, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY rooms)
SELECT q.rooms, q.n, q.q1 AS q1, q.median, q.q3 AS q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
FROM v JOIN q USING (rooms)
GROUP BY q.rooms, q.n, q.q1, q.median, q.q3
