-- uses: clean_listings
-- Median price per m2 for floors 1 to 16.
SELECT floor, count(*) AS n, quantile_cont(price_per_sqr, 0.5) AS median_price_per_sqr FROM sales WHERE price_per_sqr IS NOT NULL AND floor IS NOT NULL AND total_floors IS NOT NULL AND floor BETWEEN 1 AND 16 GROUP BY floor
