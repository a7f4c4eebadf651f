-- uses: clean_listings
-- Rent listings and quartiles of monthly rent per region.
SELECT region, count(*) AS listings, quantile_cont(price_usd, 0.25) AS q1, quantile_cont(price_usd, 0.5) AS median_price_usd,
       quantile_cont(price_usd, 0.75) AS q3
FROM clean WHERE listing_type = 'Rent' AND region IS NOT NULL GROUP BY region
