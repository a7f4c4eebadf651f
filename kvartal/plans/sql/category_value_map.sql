-- Every raw category value with its cleaned class and row count.
SELECT 'housing_type' AS column_name, raw_value, CASE WHEN raw_value = 'new building' THEN 'new building' WHEN raw_value = 'resale' THEN 'resale' WHEN raw_value = 'Новостройка' THEN 'new building' WHEN raw_value = 'новостройка' THEN 'new building' WHEN raw_value = 'Новостройка.' THEN 'new building' WHEN raw_value = 'Вторичка,кирпичный дом.' THEN 'new building' END AS clean_value, rows FROM (SELECT housing_type AS raw_value, count(*) AS rows FROM listing_log GROUP BY housing_type)
UNION ALL
SELECT 'building_type' AS column_name, raw_value, CASE WHEN contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'css') THEN NULL ELSE CASE WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'кирп') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'brick')) THEN 'brick' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'панел') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'panel')) THEN 'panel' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'монолит') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'monolith')) THEN 'monolith' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'блок') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'block') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'газоблок')) THEN 'block' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'дерев')) THEN 'wood' END END AS clean_value, rows FROM (SELECT building_type AS raw_value, count(*) AS rows FROM listing_log GROUP BY building_type)
UNION ALL
SELECT 'layout' AS column_name, raw_value, CASE WHEN contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'css') THEN NULL ELSE CASE WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'studio') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'студ')) THEN 'studio' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'free layout') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'свобод')) THEN 'free_layout' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'пентхаус') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'penthouse')) THEN 'penthouse' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'многоуров')) THEN 'multi_level' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'малосем')) THEN 'small_family' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'смежно') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'см-раз') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'см раз') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'сможно')) THEN 'adjacent_separate' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'смеж')) THEN 'adjacent' WHEN regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') IN ('separate') OR (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'раздел') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'раздель') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'алоҳида') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'alohida')) THEN 'separate' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'adjacent')) THEN 'adjacent' END END AS clean_value, rows FROM (SELECT layout AS raw_value, count(*) AS rows FROM listing_log GROUP BY layout)
UNION ALL
SELECT 'bathroom' AS column_name, raw_value, CASE WHEN contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'css') THEN NULL ELSE CASE WHEN replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', '') IN ('2', '3', '4', '2 та') OR (contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), '2+') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), '2 сан') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), '2 та') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), '3 сан') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), '4 сан')) THEN '2+ bathrooms' WHEN (contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'separate') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'раздель') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'раздел') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'алоҳида') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'alohida')) THEN 'separate' WHEN (contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'combined') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'совмещ') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'совмеш') OR contains(replace(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '.', ''), 'совмещение')) THEN 'combined' END END AS clean_value, rows FROM (SELECT bathroom AS raw_value, count(*) AS rows FROM listing_log GROUP BY bathroom)
UNION ALL
SELECT 'renovation' AS column_name, raw_value, CASE WHEN contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'css') THEN NULL ELSE CASE WHEN regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') IN ('йок', 'йўқ', 'yo''q', 'yoq', 'yuq', 'yo‘q', 'нет', 'none', 'no') THEN 'needs_renovation' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'без ремонта') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'требуется ремонт') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'needs renovation') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'ремонт керак')) THEN 'needs_renovation' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'shell') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'core') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'коробка') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'чернов')) THEN 'shell_and_core' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'pre-finished') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'white box') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'предчист')) THEN 'pre_finished' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'designer') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'дизайнер') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'авторск') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'haytec')) THEN 'designer_renovation' WHEN (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'euro') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'евро') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'люкс') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'lux') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'современ') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'комфорт')) THEN 'euro_renovation' WHEN regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') IN ('есть') OR (contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'average') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'сред') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'хорош') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'яхши') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'чистый') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'космет') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'как на фото') OR contains(regexp_replace(lower(raw_value), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'с ремонтом')) THEN 'average_condition' END END AS clean_value, rows FROM (SELECT renovation AS raw_value, count(*) AS rows FROM listing_log GROUP BY renovation)
