-- First and last scrape day, rows and distinct scrape days per stored listing.
SELECT listing_id, source, min(date_scraped) AS first_scraped, max(date_scraped) AS last_scraped,
       count(*) AS rows, count(DISTINCT date_scraped) AS scrape_days
FROM listing_log
WHERE listing_id IS NOT NULL
GROUP BY listing_id, source
