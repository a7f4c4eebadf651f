-- uses: clean_listings
-- Count and box statistics of sale price, furnished or not.
WITH v AS (SELECT furnished, price_usd AS x FROM sales WHERE furnished IS NOT NULL),
q AS (SELECT furnished, count(*) AS listings, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY furnished)
SELECT q.furnished, q.listings, q.n, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
FROM v JOIN q USING (furnished) GROUP BY ALL
