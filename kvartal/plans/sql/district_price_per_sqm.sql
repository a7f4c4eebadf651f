-- uses: clean_listings
-- Median, range and count of price per m2 per region and district.
SELECT region, district, count(*) AS n, quantile_cont(price_per_sqr, 0.5) AS median_price_per_sqr, min(price_per_sqr) AS min_price_per_sqr,
       max(price_per_sqr) AS max_price_per_sqr, quantile_cont(price_usd, 0.5) AS median_price_usd
FROM sales WHERE region IS NOT NULL AND district IS NOT NULL AND price_per_sqr IS NOT NULL GROUP BY region, district
