-- Ids the crawler must skip: stored ids plus, for site A and the older null-source
-- rows, the id re-derived from the stored URL.
WITH ids AS (
    SELECT coalesce(source, 'site_a') AS source, listing_id FROM listing_log
    UNION ALL
    SELECT coalesce(source, 'site_a') AS source,
           CASE WHEN regexp_extract(url, '-ID([A-Za-z0-9]+)\.html', 1) <> ''
                THEN regexp_extract(url, '-ID([A-Za-z0-9]+)\.html', 1) ELSE url END AS listing_id
    FROM listing_log
    WHERE coalesce(source, 'site_a') <> 'site_b'
)
SELECT DISTINCT source, listing_id FROM ids WHERE listing_id IS NOT NULL
