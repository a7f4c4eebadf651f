-- Ids stored with several URLs and URLs stored under several ids, per source.
WITH rows_ AS (SELECT * FROM listing_log WHERE listing_id IS NOT NULL AND url IS NOT NULL)
SELECT 'id_many_urls' AS kind, source, listing_id AS value,
       count(DISTINCT url) AS distinct_values, count(*) AS rows
FROM rows_ GROUP BY source, listing_id HAVING count(DISTINCT url) >= 2
UNION ALL
SELECT 'url_many_ids' AS kind, source, url AS value,
       count(DISTINCT listing_id) AS distinct_values, count(*) AS rows
FROM rows_ GROUP BY source, url HAVING count(DISTINCT listing_id) >= 2
