-- Rows, distinct listings and first-seen listings per scrape day and source.
WITH firsts AS (
    SELECT listing_id, source, min(date_scraped) AS date_scraped
    FROM listing_log GROUP BY listing_id, source
),
first_counts AS (
    SELECT date_scraped, source, count(*) AS first_seen FROM firsts GROUP BY date_scraped, source
),
volume AS (
    SELECT date_scraped, source, count(*) AS rows, count(DISTINCT listing_id) AS listings
    FROM listing_log GROUP BY date_scraped, source
)
SELECT v.date_scraped, v.source, v.rows, v.listings, coalesce(f.first_seen, 0) AS first_seen
FROM volume v
LEFT JOIN first_counts f
  ON v.date_scraped IS NOT DISTINCT FROM f.date_scraped AND v.source IS NOT DISTINCT FROM f.source
