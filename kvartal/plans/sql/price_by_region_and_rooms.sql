-- uses: clean_listings
-- Median sale price per m2 per region and room count.
SELECT region, rooms, count(*) AS n, quantile_cont(price_per_sqr, 0.5) AS median_price_per_sqr
FROM sales WHERE region IS NOT NULL AND rooms BETWEEN 1 AND 6 AND price_per_sqr IS NOT NULL GROUP BY region, rooms
