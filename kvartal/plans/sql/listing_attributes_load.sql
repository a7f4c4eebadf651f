-- uses: clean_listings
-- Listing id with its 24 flags as booleans.
SELECT listing_id, amenity_air_conditioning = 1 AS amenity_air_conditioning, amenity_balcony = 1 AS amenity_balcony, amenity_cable_tv = 1 AS amenity_cable_tv, amenity_internet = 1 AS amenity_internet, amenity_kitchen = 1 AS amenity_kitchen, amenity_refrigerator = 1 AS amenity_refrigerator, amenity_tv = 1 AS amenity_tv, amenity_telephone = 1 AS amenity_telephone, amenity_washing_machine = 1 AS amenity_washing_machine, nearby_bus_stop = 1 AS nearby_bus_stop, nearby_cafe = 1 AS nearby_cafe, nearby_clinic = 1 AS nearby_clinic, nearby_entertainment = 1 AS nearby_entertainment, nearby_green_area = 1 AS nearby_green_area, nearby_hospital = 1 AS nearby_hospital, nearby_kindergarten = 1 AS nearby_kindergarten, nearby_park = 1 AS nearby_park, nearby_parking = 1 AS nearby_parking, nearby_playground = 1 AS nearby_playground, nearby_restaurant = 1 AS nearby_restaurant, nearby_school = 1 AS nearby_school, nearby_shops = 1 AS nearby_shops, nearby_supermarket = 1 AS nearby_supermarket, near_metro_mentioned = 1 AS near_metro_mentioned FROM clean
