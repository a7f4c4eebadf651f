-- Every distinct amenity and nearby tag with its row count and export flag.
WITH t AS (
    SELECT 'amenities' AS list_name, unnest(list_distinct(list_filter(list_transform(list_transform(string_split(amenities, ','), lambda t: regexp_replace(t, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')), lambda t: CASE WHEN lower(t) IN ('metro', 'метро') THEN 'Metro' ELSE t END), lambda t: t <> ''))) AS tag FROM listing_log WHERE amenities IS NOT NULL
    UNION ALL
    SELECT 'nearby', unnest(list_distinct(list_filter(list_transform(list_transform(string_split(nearby, ','), lambda t: regexp_replace(t, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')), lambda t: CASE WHEN lower(t) IN ('metro', 'метро') THEN 'Metro' ELSE t END), lambda t: t <> ''))) FROM listing_log WHERE nearby IS NOT NULL
)
SELECT list_name, tag, count(*) AS rows,
       CASE WHEN list_name = 'amenities' THEN tag IN ('Air Conditioning', 'Balcony', 'Cable TV', 'Internet', 'Kitchen', 'Refrigerator', 'TV', 'Telephone', 'Washing Machine')
            ELSE tag IN ('Bus Stop', 'Cafe', 'Clinic', 'Entertainment', 'Green Area', 'Hospital', 'Kindergarten', 'Park', 'Parking', 'Playground', 'Restaurant', 'School', 'Shops', 'Supermarket') END AS exported
FROM t GROUP BY list_name, tag
