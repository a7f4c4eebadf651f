-- Rows, distinct keys, surplus rows and repeated keys for whole records and for listing_id.
WITH rec AS (
    SELECT count(*) AS c FROM listing_log
    GROUP BY listing_id, source, seller_type, housing_type, region, district, rooms, living_area_m2,
             kitchen_area_m2, total_area_m2, floor, total_floors, building_type, layout, build_year,
             ceiling_height, bathroom, furnished, renovation, commission, amenities, nearby, negotiable,
             price, currency, published_date, description, date_scraped, url
),
ids AS (SELECT count(*) AS c FROM listing_log GROUP BY listing_id)
SELECT 'record' AS key_name, sum(c) AS rows, count(*) AS distinct_keys, sum(c) - count(*) AS surplus_rows,
       count(*) FILTER (WHERE c > 1) AS repeated_keys FROM rec
UNION ALL
SELECT 'listing_id', sum(c), count(*), sum(c) - count(*), count(*) FILTER (WHERE c > 1) FROM ids
