-- uses: clean_listings
-- The ten most frequent (rooms, rounded area) pairs of sale listings.
SELECT CAST(row_number() OVER (ORDER BY count DESC, rooms, area_int) AS INTEGER) AS rank, rooms, area_int, count,
       CAST(rooms AS VARCHAR) || ' xonali, ' || CAST(area_int AS VARCHAR) || ' m²' AS label
FROM (SELECT rooms, CAST(round_even(total_area_m2, 0) AS INTEGER) AS area_int, count(*) AS count
      FROM sales WHERE rooms IS NOT NULL AND total_area_m2 IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
