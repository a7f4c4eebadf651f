-- Versions of every listing's terms with the days on which they held.
WITH days AS (
    SELECT coalesce(source, 'site_a') AS source, listing_id, CAST(date_scraped AS DATE) AS day,
           arg_max({'price': price, 'currency': currency, 'seller_type': seller_type, 'negotiable': negotiable, 'commission': commission}, ingest_seq) AS terms
    FROM listing_log GROUP BY 1, 2, 3
), marked AS (
    SELECT *, row_number() OVER w = 1 OR terms IS DISTINCT FROM lag(terms) OVER w AS begins FROM days WINDOW w AS (PARTITION BY source, listing_id ORDER BY day)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY source, listing_id ORDER BY day) AS version FROM marked
), versions AS (
    SELECT source, listing_id, version::INT AS version, min(day) AS valid_from, count(*) AS scraped_days, arg_min(terms, day) AS t FROM numbered GROUP BY source, listing_id, version
)
SELECT source, listing_id, version, valid_from, CAST(lead(valid_from) OVER (PARTITION BY source, listing_id ORDER BY version) - 1 AS DATE) AS valid_to,
       scraped_days, t.price AS price, t.currency AS currency, t.seller_type AS seller_type, t.negotiable AS negotiable, t.commission AS commission
FROM versions
