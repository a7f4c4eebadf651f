-- Type, rows, null count and null percentage of every column of the raw log.
WITH n AS (UNPIVOT (SELECT count(*) FILTER (WHERE ingest_seq IS NULL) AS ingest_seq, count(*) FILTER (WHERE listing_id IS NULL) AS listing_id, count(*) FILTER (WHERE source IS NULL) AS source, count(*) FILTER (WHERE seller_type IS NULL) AS seller_type, count(*) FILTER (WHERE housing_type IS NULL) AS housing_type, count(*) FILTER (WHERE region IS NULL) AS region, count(*) FILTER (WHERE district IS NULL) AS district, count(*) FILTER (WHERE rooms IS NULL) AS rooms, count(*) FILTER (WHERE living_area_m2 IS NULL OR isnan(living_area_m2)) AS living_area_m2, count(*) FILTER (WHERE kitchen_area_m2 IS NULL OR isnan(kitchen_area_m2)) AS kitchen_area_m2, count(*) FILTER (WHERE total_area_m2 IS NULL OR isnan(total_area_m2)) AS total_area_m2, count(*) FILTER (WHERE floor IS NULL) AS floor, count(*) FILTER (WHERE total_floors IS NULL) AS total_floors, count(*) FILTER (WHERE building_type IS NULL) AS building_type, count(*) FILTER (WHERE layout IS NULL) AS layout, count(*) FILTER (WHERE build_year IS NULL) AS build_year, count(*) FILTER (WHERE ceiling_height IS NULL OR isnan(ceiling_height)) AS ceiling_height, count(*) FILTER (WHERE bathroom IS NULL) AS bathroom, count(*) FILTER (WHERE furnished IS NULL) AS furnished, count(*) FILTER (WHERE renovation IS NULL) AS renovation, count(*) FILTER (WHERE commission IS NULL) AS commission, count(*) FILTER (WHERE amenities IS NULL) AS amenities, count(*) FILTER (WHERE nearby IS NULL) AS nearby, count(*) FILTER (WHERE negotiable IS NULL) AS negotiable, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price, count(*) FILTER (WHERE currency IS NULL) AS currency, count(*) FILTER (WHERE published_date IS NULL) AS published_date, count(*) FILTER (WHERE description IS NULL) AS description, count(*) FILTER (WHERE date_scraped IS NULL) AS date_scraped, count(*) FILTER (WHERE url IS NULL) AS url FROM listing_log) ON ingest_seq, listing_id, source, seller_type, housing_type, region, district, rooms, living_area_m2, kitchen_area_m2, total_area_m2, floor, total_floors, building_type, layout, build_year, ceiling_height, bathroom, furnished, renovation, commission, amenities, nearby, negotiable, price, currency, published_date, description, date_scraped, url INTO NAME column_name VALUE nulls)
SELECT column_name, CAST(CASE WHEN column_name = 'ingest_seq' THEN 1 WHEN column_name = 'listing_id' THEN 2 WHEN column_name = 'source' THEN 3 WHEN column_name = 'seller_type' THEN 4 WHEN column_name = 'housing_type' THEN 5 WHEN column_name = 'region' THEN 6 WHEN column_name = 'district' THEN 7 WHEN column_name = 'rooms' THEN 8 WHEN column_name = 'living_area_m2' THEN 9 WHEN column_name = 'kitchen_area_m2' THEN 10 WHEN column_name = 'total_area_m2' THEN 11 WHEN column_name = 'floor' THEN 12 WHEN column_name = 'total_floors' THEN 13 WHEN column_name = 'building_type' THEN 14 WHEN column_name = 'layout' THEN 15 WHEN column_name = 'build_year' THEN 16 WHEN column_name = 'ceiling_height' THEN 17 WHEN column_name = 'bathroom' THEN 18 WHEN column_name = 'furnished' THEN 19 WHEN column_name = 'renovation' THEN 20 WHEN column_name = 'commission' THEN 21 WHEN column_name = 'amenities' THEN 22 WHEN column_name = 'nearby' THEN 23 WHEN column_name = 'negotiable' THEN 24 WHEN column_name = 'price' THEN 25 WHEN column_name = 'currency' THEN 26 WHEN column_name = 'published_date' THEN 27 WHEN column_name = 'description' THEN 28 WHEN column_name = 'date_scraped' THEN 29 WHEN column_name = 'url' THEN 30 END AS INTEGER) AS position, CASE WHEN column_name = 'ingest_seq' THEN 'bigint' WHEN column_name = 'listing_id' THEN 'string' WHEN column_name = 'source' THEN 'string' WHEN column_name = 'seller_type' THEN 'string' WHEN column_name = 'housing_type' THEN 'string' WHEN column_name = 'region' THEN 'string' WHEN column_name = 'district' THEN 'string' WHEN column_name = 'rooms' THEN 'int' WHEN column_name = 'living_area_m2' THEN 'double' WHEN column_name = 'kitchen_area_m2' THEN 'double' WHEN column_name = 'total_area_m2' THEN 'double' WHEN column_name = 'floor' THEN 'int' WHEN column_name = 'total_floors' THEN 'int' WHEN column_name = 'building_type' THEN 'string' WHEN column_name = 'layout' THEN 'string' WHEN column_name = 'build_year' THEN 'int' WHEN column_name = 'ceiling_height' THEN 'double' WHEN column_name = 'bathroom' THEN 'string' WHEN column_name = 'furnished' THEN 'int' WHEN column_name = 'renovation' THEN 'string' WHEN column_name = 'commission' THEN 'int' WHEN column_name = 'amenities' THEN 'string' WHEN column_name = 'nearby' THEN 'string' WHEN column_name = 'negotiable' THEN 'int' WHEN column_name = 'price' THEN 'double' WHEN column_name = 'currency' THEN 'string' WHEN column_name = 'published_date' THEN 'string' WHEN column_name = 'description' THEN 'string' WHEN column_name = 'date_scraped' THEN 'string' WHEN column_name = 'url' THEN 'string' END AS data_type,
       (SELECT count(*) FROM listing_log) AS rows, nulls, 100.0 * nulls / (SELECT count(*) FROM listing_log) AS null_pct
FROM n
