-- uses: clean_listings
-- Median price per m2 on first, top and middle floors.
SELECT position, count(*) AS n, quantile_cont(price_per_sqr, 0.5) AS median_price_per_sqr FROM (
  SELECT price_per_sqr, CASE WHEN floor = 1 THEN 'first' WHEN floor = total_floors THEN 'last' ELSE 'middle' END AS position
  FROM sales WHERE price_per_sqr IS NOT NULL AND floor IS NOT NULL AND total_floors IS NOT NULL AND floor BETWEEN 1 AND 16) GROUP BY position
