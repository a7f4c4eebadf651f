-- Count, mean, sample std, min, interpolated quartiles and max of the numeric log columns.
WITH v AS (
    UNPIVOT (
        SELECT CAST(rooms AS DOUBLE) AS rooms, living_area_m2, kitchen_area_m2, total_area_m2,
               CAST(floor AS DOUBLE) AS floor, CAST(total_floors AS DOUBLE) AS total_floors,
               CAST(build_year AS DOUBLE) AS build_year, ceiling_height, price
        FROM listing_log
    ) ON rooms, living_area_m2, kitchen_area_m2, total_area_m2, floor, total_floors, build_year, ceiling_height, price
    INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY column_name
