-- Frequencies of the raw categorical columns, most frequent first, ties by value.
WITH v AS (
    UNPIVOT (SELECT seller_type, housing_type, region, district, building_type, layout, bathroom,
                    renovation, currency, source FROM listing_log)
    ON seller_type, housing_type, region, district, building_type, layout, bathroom, renovation, currency, source
    INTO NAME column_name VALUE value
),
c AS (SELECT column_name, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM c
