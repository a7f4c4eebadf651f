-- Every raw district spelling with its cleaned name and row count.
SELECT district AS raw_district, CASE WHEN district IS NULL THEN NULL WHEN regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') = '' OR contains(lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')), 'css') THEN NULL ELSE coalesce(CASE WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'mirzo-ulugbek district' THEN 'Mirzo Ulugbek' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'yunusabad district' THEN 'Yunusabad' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'yakkasaray district' THEN 'Yakkasaray' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'mirabad district' THEN 'Mirabad' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'yashnabad district' THEN 'Yashnabad' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'chilanzar district' THEN 'Chilanzar' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'shaykhantakhur district' THEN 'Shaykhantakhur' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'sergeli district' THEN 'Sergeli' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'uchtepa district' THEN 'Uchtepa' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'алмазарский район' THEN 'Almazar' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'бектемирский район' THEN 'Bektemir' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'мирабад' THEN 'Mirabad' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'учтепа' THEN 'Uchtepa' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'samarkand' THEN 'Samarkand' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'bukhara' THEN 'Bukhara' WHEN lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 'navoiy' THEN 'Navoiy' END, array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace(translate(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(lower(regexp_replace(district, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')), ' district', ''), ' район', ''), 'ский', ''), 'ская', ''), 'ское', ''), 'ё', 'yo'), 'ж', 'zh'), 'х', 'kh'), 'ц', 'ts'), 'ч', 'ch'), 'ш', 'sh'), 'щ', 'shch'), 'ъ', ''), 'ь', ''), 'ю', 'yu'), 'я', 'ya'), 'абвгдезийклмнопрстуфыэўқғҳ', 'abvgdeziyklmnoprstufyeoqgh'), '[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || r[2:] ELSE r END), '')) END AS clean_district, count(*) AS rows
FROM listing_log GROUP BY district
