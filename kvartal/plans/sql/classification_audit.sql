-- Rows per listing type, rows hitting both keyword lists and rows hitting none, after the price steps.
WITH p AS (
    SELECT CASE WHEN currency = 'UZS' THEN round_even(price / 12700.0 * 10, 0) / 10 ELSE price END AS price_usd,
           ((CAST(contains(lower(coalesce(description, '')), 'сдаётся') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'сдается') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'сдам') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'сдаю') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'аренда') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'аренду') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'посуточно') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'помесячно') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'ижарага') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'ижара') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'ijaraga') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'ijara') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'ijaraga beriladi') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'topshiriladi') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'арендага') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'for rent') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'to rent') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'lease') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'tenant') AS INTEGER)) * 3 + (CAST(contains(lower(coalesce(url, '')), 'сдаётся') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'сдается') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'сдам') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'сдаю') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'аренда') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'аренду') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'посуточно') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'помесячно') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'ижарага') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'ижара') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'ijaraga') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'ijara') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'ijaraga beriladi') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'topshiriladi') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'арендага') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'for rent') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'to rent') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'lease') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'tenant') AS INTEGER))) AS r, ((CAST(contains(lower(coalesce(description, '')), 'продаётся') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'продается') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'продам') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'продаю') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'продажа') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'сотилади') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'sotiladi') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'sotaman') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'sotuv') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'sotish') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'ипотека') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'рассрочка') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'ipoteka') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'for sale') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'sell') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'selling') AS INTEGER) + CAST(contains(lower(coalesce(description, '')), 'mortgage') AS INTEGER)) * 3 + (CAST(contains(lower(coalesce(url, '')), 'продаётся') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'продается') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'продам') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'продаю') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'продажа') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'сотилади') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'sotiladi') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'sotaman') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'sotuv') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'sotish') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'ипотека') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'рассрочка') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'ipoteka') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'for sale') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'sell') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'selling') AS INTEGER) + CAST(contains(lower(coalesce(url, '')), 'mortgage') AS INTEGER))) AS s
    FROM (SELECT * FROM listing_log QUALIFY row_number() OVER (PARTITION BY listing_id, source, seller_type, housing_type, region, district, rooms, living_area_m2, kitchen_area_m2, total_area_m2, floor, total_floors, building_type, layout, build_year, ceiling_height, bathroom, furnished, renovation, commission, amenities, nearby, negotiable, price, currency, published_date, description, date_scraped, url ORDER BY ingest_seq) = 1) x WHERE price IS NOT NULL
)
SELECT CASE WHEN price_usd >= 10000 OR (price_usd >= 2000 AND s > r) THEN 'Sale' ELSE 'Rent' END AS listing_type,
       count(*) AS rows, count(*) FILTER (WHERE r > 0 AND s > 0) AS both_hit, count(*) FILTER (WHERE r = 0 AND s = 0) AS no_hit
FROM p GROUP BY 1
