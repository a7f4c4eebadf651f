-- uses: clean_listings
-- Median price per m2 per region against the median of the regional medians.
WITH g AS (SELECT region, quantile_cont(price_per_sqr, 0.5) AS median_price_per_sqr FROM sales WHERE region IS NOT NULL GROUP BY region),
b AS (SELECT quantile_cont(median_price_per_sqr, 0.5) AS benchmark FROM g)
SELECT region, median_price_per_sqr, benchmark, median_price_per_sqr >= benchmark AS at_or_above FROM g, b
