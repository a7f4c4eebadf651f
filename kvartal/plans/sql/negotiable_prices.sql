-- uses: clean_listings
-- Median and 50-bin histogram of sale prices, negotiable and fixed, each group on its own range.
WITH
v AS (SELECT negotiable, price_usd AS x FROM sales WHERE price_usd IS NOT NULL AND negotiable IS NOT NULL),
r AS (SELECT negotiable, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, quantile_cont(x, 0.5) AS median
      FROM v GROUP BY negotiable),
gz AS (SELECT negotiable, x, r.lo, r.hi, least(greatest(CAST(floor((x - r.lo) * (50.0 / (r.hi - r.lo))) AS INTEGER), 0), 49) AS g0
       FROM v JOIN r USING (negotiable)),
b AS (SELECT negotiable, CASE WHEN x < (CASE WHEN g0 >= 50 THEN gz.hi ELSE gz.lo + CAST(g0 AS DOUBLE) * ((gz.hi - gz.lo) / 50.0) END) THEN g0 - 1
                     WHEN x >= (CASE WHEN g0 + 1 >= 50 THEN gz.hi ELSE gz.lo + CAST(g0 + 1 AS DOUBLE) * ((gz.hi - gz.lo) / 50.0) END) AND g0 <> 49 THEN g0 + 1 ELSE g0 END + 1 AS bin
      FROM gz),
c AS (SELECT negotiable, bin, count(*) AS count FROM b GROUP BY ALL),
spine AS (SELECT r.*, CAST(i AS INTEGER) AS bin FROM r, range(1, 51) t(i))
SELECT s.negotiable, s.bin, CASE WHEN s.bin - 1 >= 50 THEN s.hi ELSE s.lo + CAST(s.bin - 1 AS DOUBLE) * ((s.hi - s.lo) / 50.0) END AS lo,
       CASE WHEN s.bin >= 50 THEN s.hi ELSE s.lo + CAST(s.bin AS DOUBLE) * ((s.hi - s.lo) / 50.0) END AS hi,
       coalesce(c.count, 0) AS count, s.median
FROM spine s LEFT JOIN c USING (negotiable, bin)
