-- uses: clean_listings
-- Median sale price with and without each amenity.
WITH v AS (UNPIVOT (SELECT price_usd, amenity_air_conditioning, amenity_balcony, amenity_cable_tv, amenity_internet, amenity_kitchen, amenity_refrigerator, amenity_tv, amenity_telephone, amenity_washing_machine FROM sales WHERE price_usd IS NOT NULL)
           ON amenity_air_conditioning, amenity_balcony, amenity_cable_tv, amenity_internet, amenity_kitchen, amenity_refrigerator, amenity_tv, amenity_telephone, amenity_washing_machine INTO NAME amenity VALUE has)
SELECT amenity, count(*) FILTER (WHERE has = 1) AS n_with, quantile_cont(price_usd, 0.5) FILTER (WHERE has = 1) AS median_with,
       count(*) FILTER (WHERE has = 0) AS n_without, quantile_cont(price_usd, 0.5) FILTER (WHERE has = 0) AS median_without
FROM v GROUP BY amenity
