-- uses: clean_listings
-- Price per m2 and amenities for every combination of the four dimensions, rows without a dimension left out of its groups.
WITH measured AS (SELECT region, district, building_type, rooms, price_per_sqr, amenity_air_conditioning + amenity_balcony + amenity_cable_tv + amenity_internet + amenity_kitchen + amenity_refrigerator + amenity_tv + amenity_telephone + amenity_washing_machine AS amenities FROM sales WHERE price_per_sqr IS NOT NULL),
cubed AS (
    SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(district) = 0 THEN 'district' END,
                     CASE WHEN grouping(building_type) = 0 THEN 'building_type' END, CASE WHEN grouping(rooms) = 0 THEN 'rooms' END) AS names,
           region, district, building_type, rooms, count(*) AS listings, quantile_cont(price_per_sqr, 0.5) AS median_price_per_sqr, avg(amenities) AS mean_amenities
    FROM measured GROUP BY CUBE (region, district, building_type, rooms)
    HAVING (grouping(region) = 1 OR region IS NOT NULL) AND (grouping(district) = 1 OR district IS NOT NULL)
       AND (grouping(building_type) = 1 OR building_type IS NOT NULL) AND (grouping(rooms) = 1 OR rooms IS NOT NULL)
)
SELECT CASE WHEN names = '' THEN 'all' ELSE names END AS grouped_by, region, district, building_type, rooms, listings, median_price_per_sqr, mean_amenities,
       rank() OVER (PARTITION BY names ORDER BY round(median_price_per_sqr, 4)) AS price_rank
FROM cubed
