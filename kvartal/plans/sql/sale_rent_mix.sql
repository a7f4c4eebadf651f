-- uses: clean_listings
-- Sale and rent shares per region; null shares when a region has no sales.
WITH g AS (SELECT region, count(*) AS listings, count(*) FILTER (WHERE listing_type = 'Sale') AS sales
           FROM clean WHERE region IS NOT NULL GROUP BY region)
SELECT region, listings, sales,
       CASE WHEN sales > 0 THEN round_even(100.0 * sales / listings * 100, 0) / 100 END AS sale_pct,
       CASE WHEN sales > 0 THEN 100.0 - round_even(100.0 * sales / listings * 100, 0) / 100 END AS rent_pct
FROM g
