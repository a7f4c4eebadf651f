-- uses: clean_listings
-- Listings online, first and last seen per day, region and type, with the median of the prices asked on that day.
WITH scrapes AS (
    SELECT l.listing_id, CAST(l.date_scraped AS DATE) AS day, l.ingest_seq,
           CASE WHEN l.currency = 'UZS' THEN round_even(l.price / 12700, 1) ELSE l.price END AS price, c.region, c.listing_type
    FROM listing_log l JOIN clean c USING (listing_id) WHERE c.region IS NOT NULL
), spans AS (
    SELECT listing_id, region, listing_type, min(day) AS first, max(day) AS last FROM scrapes GROUP BY ALL
), online AS (
    SELECT s.*, CAST(d.day AS DATE) AS day FROM spans s, LATERAL (SELECT unnest(generate_series(s.first, s.last, INTERVAL 1 DAY)) AS day) d
), asked AS (
    SELECT o.listing_id, o.day, arg_max(s.price, (s.day, s.ingest_seq)) AS price
    FROM online o JOIN scrapes s ON s.listing_id = o.listing_id AND s.day <= o.day AND s.price IS NOT NULL GROUP BY ALL
)
SELECT day, region, listing_type, count(*) AS active, count_if(day = first) AS first_seen, count_if(day = last) AS last_seen,
       quantile_cont(price, 0.5) AS median_price_usd
FROM online LEFT JOIN asked USING (listing_id, day) GROUP BY day, region, listing_type
