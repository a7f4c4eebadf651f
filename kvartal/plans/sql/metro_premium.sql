-- uses: clean_listings
-- Median price by room count and metro mention, for sales and rents.
SELECT listing_type, rooms, near_metro_mentioned, count(*) AS n, quantile_cont(price_usd, 0.5) AS median_price_usd
FROM clean WHERE listing_type IN ('Sale', 'Rent') AND rooms IN (1, 2, 3) AND price_usd IS NOT NULL AND near_metro_mentioned IS NOT NULL
GROUP BY listing_type, rooms, near_metro_mentioned
