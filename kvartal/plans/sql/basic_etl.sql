-- Short cleaning job: earliest row per listing_id, then null prices dropped, USD, housing whitelist, rooms < 7.
WITH firsts AS (SELECT * FROM listing_log QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingest_seq) = 1)
SELECT ingest_seq, listing_id, source, seller_type, CASE WHEN housing_type = 'new building' THEN 'new building' WHEN housing_type = 'resale' THEN 'resale' WHEN housing_type = 'Новостройка' THEN 'new building' WHEN housing_type = 'новостройка' THEN 'new building' WHEN housing_type = 'Новостройка.' THEN 'new building' WHEN housing_type = 'Вторичка,кирпичный дом.' THEN 'new building' END AS housing_type, region, district, rooms, total_area_m2, floor, total_floors, building_type, layout, build_year, ceiling_height, bathroom, furnished, renovation, commission, amenities, nearby, negotiable, price, currency, published_date, description, date_scraped, url,
       CASE WHEN currency = 'UZS' THEN round_even(price / 12700.0 * 10, 0) / 10 ELSE price END AS price_usd
FROM firsts WHERE price IS NOT NULL AND rooms < 7
