-- Published-date text as dates, relative and month-name forms resolved against the scrape date.
WITH b AS (
    SELECT ingest_seq, published_date, date_scraped, lower(regexp_replace(published_date, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS s,
           try_strptime(CASE WHEN regexp_full_match(date_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN date_scraped END, '%Y-%m-%d')::DATE AS as_of
    FROM listing_log
),
m AS (
    SELECT *, regexp_extract(s, '([0-9]{1,2})[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+([a-zа-яё]+)[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+([0-9]{4})', ['d', 'm', 'y']) AS dm FROM b
),
r AS (
    SELECT *, CASE
        WHEN published_date IS NULL OR as_of IS NULL THEN NULL
        WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(s, '%d/%m/%Y') IS NOT NULL THEN try_strptime(s, '%d/%m/%Y')::DATE
        WHEN contains(s, 'сегодня') OR contains(s, 'today') THEN as_of
        WHEN contains(s, 'вчера') OR contains(s, 'yesterday') THEN as_of - 1
        WHEN dm.m <> '' AND (SELECT CASE WHEN m = 'января' THEN 1 WHEN m = 'февраля' THEN 2 WHEN m = 'марта' THEN 3 WHEN m = 'апреля' THEN 4 WHEN m = 'мая' THEN 5 WHEN m = 'июня' THEN 6 WHEN m = 'июля' THEN 7 WHEN m = 'августа' THEN 8 WHEN m = 'сентября' THEN 9 WHEN m = 'октября' THEN 10 WHEN m = 'ноября' THEN 11 WHEN m = 'декабря' THEN 12 WHEN m = 'january' THEN 1 WHEN m = 'february' THEN 2 WHEN m = 'march' THEN 3 WHEN m = 'april' THEN 4 WHEN m = 'may' THEN 5 WHEN m = 'june' THEN 6 WHEN m = 'july' THEN 7 WHEN m = 'august' THEN 8 WHEN m = 'september' THEN 9 WHEN m = 'october' THEN 10 WHEN m = 'november' THEN 11 WHEN m = 'december' THEN 12 END FROM (SELECT dm.m AS m)) IS NOT NULL
            THEN try_strptime(dm.y || '-' || lpad((SELECT CAST(CASE WHEN m = 'января' THEN 1 WHEN m = 'февраля' THEN 2 WHEN m = 'марта' THEN 3 WHEN m = 'апреля' THEN 4 WHEN m = 'мая' THEN 5 WHEN m = 'июня' THEN 6 WHEN m = 'июля' THEN 7 WHEN m = 'августа' THEN 8 WHEN m = 'сентября' THEN 9 WHEN m = 'октября' THEN 10 WHEN m = 'ноября' THEN 11 WHEN m = 'декабря' THEN 12 WHEN m = 'january' THEN 1 WHEN m = 'february' THEN 2 WHEN m = 'march' THEN 3 WHEN m = 'april' THEN 4 WHEN m = 'may' THEN 5 WHEN m = 'june' THEN 6 WHEN m = 'july' THEN 7 WHEN m = 'august' THEN 8 WHEN m = 'september' THEN 9 WHEN m = 'october' THEN 10 WHEN m = 'november' THEN 11 WHEN m = 'december' THEN 12 END AS VARCHAR) FROM (SELECT dm.m AS m)), 2, '0') || '-' || lpad(dm.d, 2, '0'), '%Y-%m-%d')::DATE
        END AS published_on
    FROM m
)
SELECT ingest_seq, published_date, date_scraped, published_on, published_date IS NOT NULL AND published_on IS NULL AS unresolved FROM r
