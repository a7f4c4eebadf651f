-- uses: clean_listings
-- Sale listings per amenity in Tashkent Region against the mean of the nine counts.
WITH s AS (UNPIVOT (SELECT coalesce(sum(amenity_air_conditioning), 0) AS amenity_air_conditioning, coalesce(sum(amenity_balcony), 0) AS amenity_balcony, coalesce(sum(amenity_cable_tv), 0) AS amenity_cable_tv, coalesce(sum(amenity_internet), 0) AS amenity_internet, coalesce(sum(amenity_kitchen), 0) AS amenity_kitchen, coalesce(sum(amenity_refrigerator), 0) AS amenity_refrigerator, coalesce(sum(amenity_tv), 0) AS amenity_tv, coalesce(sum(amenity_telephone), 0) AS amenity_telephone, coalesce(sum(amenity_washing_machine), 0) AS amenity_washing_machine
                    FROM sales WHERE region = 'Tashkent Region')
           ON amenity_air_conditioning, amenity_balcony, amenity_cable_tv, amenity_internet, amenity_kitchen, amenity_refrigerator, amenity_tv, amenity_telephone, amenity_washing_machine INTO NAME amenity VALUE listings)
SELECT amenity, CAST(listings AS BIGINT) AS listings, (SELECT avg(listings) FROM s) AS mean_listings,
       listings >= (SELECT avg(listings) FROM s) AS at_or_above FROM s
