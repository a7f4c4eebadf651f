-- uses: clean_listings
-- Review slices: price rules over the deduplicated, priced rows; the others over the cleaned rows.
WITH p AS (SELECT *, CASE WHEN currency = 'UZS' THEN round_even(price / 12700.0 * 10, 0) / 10 ELSE price END AS price_usd
           FROM (SELECT * FROM listing_log QUALIFY row_number() OVER (PARTITION BY listing_id, source, seller_type, housing_type, region, district, rooms, living_area_m2, kitchen_area_m2, total_area_m2, floor, total_floors, building_type, layout, build_year, ceiling_height, bathroom, furnished, renovation, commission, amenities, nearby, negotiable, price, currency, published_date, description, date_scraped, url ORDER BY ingest_seq) = 1) x),
hits AS (
    SELECT 'null_price' AS rule, * FROM p WHERE price IS NULL
    UNION ALL SELECT 'uzs', * FROM p WHERE currency = 'UZS'
    UNION ALL SELECT 'usd_3000_30000', * FROM p WHERE price_usd > 3000 AND price_usd < 30000
    UNION ALL SELECT 'usd_3000_5000', * FROM p WHERE price_usd > 3000 AND price_usd < 5000
)
SELECT rule, ingest_seq, listing_id, price, currency, price_usd, total_area_m2, floor, build_year FROM hits
UNION ALL SELECT 'area_over_125', ingest_seq, listing_id, price, currency, price_usd, total_area_m2, floor, build_year FROM clean WHERE total_area_m2 > 125
UNION ALL SELECT 'floor_over_30', ingest_seq, listing_id, price, currency, price_usd, total_area_m2, floor, build_year FROM clean WHERE floor > 30
UNION ALL SELECT 'null_build_year', ingest_seq, listing_id, price, currency, price_usd, total_area_m2, floor, build_year FROM clean WHERE build_year IS NULL
UNION ALL SELECT 'sale_over_500000', ingest_seq, listing_id, price, currency, price_usd, total_area_m2, floor, build_year FROM clean WHERE listing_type = 'Sale' AND price_usd > 500000
