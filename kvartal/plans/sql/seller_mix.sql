-- uses: clean_listings
-- Seller type shares among sales with box statistics of price.
WITH v AS (SELECT seller_type, price_usd AS x FROM sales WHERE seller_type IS NOT NULL),
q AS (SELECT seller_type, count(*) AS listings, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY seller_type)
SELECT q.seller_type, q.listings, round_even(100.0 * q.listings / (SELECT count(*) FROM v) * 10, 0) / 10 AS share, q.n, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
FROM v JOIN q USING (seller_type) GROUP BY ALL
