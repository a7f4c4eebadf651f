-- uses: clean_listings
-- Sale listings that no other one in their district beats on price, area, amenities and renovation together.
WITH offers AS (
    SELECT listing_id, region, district, price_usd, total_area_m2, amenity_air_conditioning + amenity_balcony + amenity_cable_tv + amenity_internet + amenity_kitchen + amenity_refrigerator + amenity_tv + amenity_telephone + amenity_washing_machine AS amenity_count,
           coalesce(renovation IN ('euro_renovation', 'designer_renovation'), false) AS well_renovated, url
    FROM sales WHERE region IS NOT NULL AND district IS NOT NULL
)
SELECT * FROM offers o WHERE NOT EXISTS (
    SELECT 1 FROM offers b
    WHERE b.region = o.region AND b.district = o.district AND b.price_usd <= o.price_usd AND b.total_area_m2 >= o.total_area_m2
      AND b.amenity_count >= o.amenity_count AND b.well_renovated >= o.well_renovated
      AND (b.price_usd < o.price_usd OR b.total_area_m2 > o.total_area_m2 OR b.amenity_count > o.amenity_count OR b.well_renovated > o.well_renovated)
)
