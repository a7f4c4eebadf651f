-- uses: clean_listings
-- Equal-width histograms of log10(x + 1): price in USD after the price steps, area and floor of the cleaned rows.
SELECT * FROM (WITH
v AS (SELECT log10(price_usd + 1) AS x FROM (SELECT CASE WHEN currency = 'UZS' THEN round_even(price / 12700.0 * 10, 0) / 10 ELSE price END AS price_usd FROM (SELECT * FROM listing_log QUALIFY row_number() OVER (PARTITION BY listing_id, source, seller_type, housing_type, region, district, rooms, living_area_m2, kitchen_area_m2, total_area_m2, floor, total_floors, building_type, layout, build_year, ceiling_height, bathroom, furnished, renovation, commission, amenities, nearby, negotiable, price, currency, published_date, description, date_scraped, url ORDER BY ingest_seq) = 1) x WHERE price IS NOT NULL) WHERE price_usd > -1),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY ALL),
gz AS (SELECT x, r.lo, r.hi, least(greatest(CAST(floor((x - r.lo) * (100.0 / (r.hi - r.lo))) AS INTEGER), 0), 99) AS g0
       FROM v JOIN r ON true),
b AS (SELECT CASE WHEN x < (CASE WHEN g0 >= 100 THEN gz.hi ELSE gz.lo + CAST(g0 AS DOUBLE) * ((gz.hi - gz.lo) / 100.0) END) THEN g0 - 1
                     WHEN x >= (CASE WHEN g0 + 1 >= 100 THEN gz.hi ELSE gz.lo + CAST(g0 + 1 AS DOUBLE) * ((gz.hi - gz.lo) / 100.0) END) AND g0 <> 99 THEN g0 + 1 ELSE g0 END + 1 AS bin
      FROM gz),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY ALL),
spine AS (SELECT r.*, CAST(i AS INTEGER) AS bin FROM r, range(1, 101) t(i))
SELECT 'price_usd' AS column_name, s.bin,
       CASE WHEN s.bin - 1 >= 100 THEN s.hi ELSE s.lo + CAST(s.bin - 1 AS DOUBLE) * ((s.hi - s.lo) / 100.0) END AS lo,
       CASE WHEN s.bin >= 100 THEN s.hi ELSE s.lo + CAST(s.bin AS DOUBLE) * ((s.hi - s.lo) / 100.0) END AS hi,
       coalesce(c.count, 0) AS count
FROM spine s LEFT JOIN c USING (bin))
UNION ALL SELECT * FROM (WITH
v AS (SELECT log10(total_area_m2 + 1) AS x FROM clean WHERE total_area_m2 > -1),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY ALL),
gz AS (SELECT x, r.lo, r.hi, least(greatest(CAST(floor((x - r.lo) * (100.0 / (r.hi - r.lo))) AS INTEGER), 0), 99) AS g0
       FROM v JOIN r ON true),
b AS (SELECT CASE WHEN x < (CASE WHEN g0 >= 100 THEN gz.hi ELSE gz.lo + CAST(g0 AS DOUBLE) * ((gz.hi - gz.lo) / 100.0) END) THEN g0 - 1
                     WHEN x >= (CASE WHEN g0 + 1 >= 100 THEN gz.hi ELSE gz.lo + CAST(g0 + 1 AS DOUBLE) * ((gz.hi - gz.lo) / 100.0) END) AND g0 <> 99 THEN g0 + 1 ELSE g0 END + 1 AS bin
      FROM gz),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY ALL),
spine AS (SELECT r.*, CAST(i AS INTEGER) AS bin FROM r, range(1, 101) t(i))
SELECT 'total_area_m2' AS column_name, s.bin,
       CASE WHEN s.bin - 1 >= 100 THEN s.hi ELSE s.lo + CAST(s.bin - 1 AS DOUBLE) * ((s.hi - s.lo) / 100.0) END AS lo,
       CASE WHEN s.bin >= 100 THEN s.hi ELSE s.lo + CAST(s.bin AS DOUBLE) * ((s.hi - s.lo) / 100.0) END AS hi,
       coalesce(c.count, 0) AS count
FROM spine s LEFT JOIN c USING (bin))
UNION ALL SELECT * FROM (WITH
v AS (SELECT log10(floor + 1) AS x FROM clean WHERE floor > -1),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY ALL),
gz AS (SELECT x, r.lo, r.hi, least(greatest(CAST(floor((x - r.lo) * (17.0 / (r.hi - r.lo))) AS INTEGER), 0), 16) AS g0
       FROM v JOIN r ON true),
b AS (SELECT CASE WHEN x < (CASE WHEN g0 >= 17 THEN gz.hi ELSE gz.lo + CAST(g0 AS DOUBLE) * ((gz.hi - gz.lo) / 17.0) END) THEN g0 - 1
                     WHEN x >= (CASE WHEN g0 + 1 >= 17 THEN gz.hi ELSE gz.lo + CAST(g0 + 1 AS DOUBLE) * ((gz.hi - gz.lo) / 17.0) END) AND g0 <> 16 THEN g0 + 1 ELSE g0 END + 1 AS bin
      FROM gz),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY ALL),
spine AS (SELECT r.*, CAST(i AS INTEGER) AS bin FROM r, range(1, 18) t(i))
SELECT 'floor' AS column_name, s.bin,
       CASE WHEN s.bin - 1 >= 17 THEN s.hi ELSE s.lo + CAST(s.bin - 1 AS DOUBLE) * ((s.hi - s.lo) / 17.0) END AS lo,
       CASE WHEN s.bin >= 17 THEN s.hi ELSE s.lo + CAST(s.bin AS DOUBLE) * ((s.hi - s.lo) / 17.0) END AS hi,
       coalesce(c.count, 0) AS count
FROM spine s LEFT JOIN c USING (bin))
