-- uses: clean_listings
-- Sale price by number of amenities: medians for all counts, box statistics above zero.
WITH v AS (SELECT coalesce(amenity_air_conditioning, 0) + coalesce(amenity_balcony, 0) + coalesce(amenity_cable_tv, 0) + coalesce(amenity_internet, 0) + coalesce(amenity_kitchen, 0) + coalesce(amenity_refrigerator, 0) + coalesce(amenity_tv, 0) + coalesce(amenity_telephone, 0) + coalesce(amenity_washing_machine, 0) AS amenity_count, price_usd AS x FROM sales WHERE price_usd IS NOT NULL),
q AS (SELECT amenity_count, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY amenity_count),
b AS (SELECT q.amenity_count, q.n, q.q1, q.median, q.q3,
             min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
             max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
      FROM v JOIN q USING (amenity_count) GROUP BY q.amenity_count, q.n, q.q1, q.median, q.q3)
SELECT CAST(amenity_count AS INTEGER) AS amenity_count, n,
       CASE WHEN amenity_count > 0 THEN q1 END AS q1, median, CASE WHEN amenity_count > 0 THEN q3 END AS q3,
       CASE WHEN amenity_count > 0 THEN whisker_lo END AS whisker_lo, CASE WHEN amenity_count > 0 THEN whisker_hi END AS whisker_hi
FROM b
