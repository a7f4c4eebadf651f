-- uses: clean_listings
-- The 51-column analysis view of the cleaned listings.
SELECT listing_id, url, listing_type, seller_type, housing_type, region, district, rooms, total_area_m2, price, currency, price_usd, price_per_sqr, floor, total_floors, building_type, layout, build_year, age, ceiling_height, bathroom, furnished, renovation, amenity_air_conditioning, amenity_balcony, amenity_cable_tv, amenity_internet, amenity_kitchen, amenity_refrigerator, amenity_tv, amenity_telephone, amenity_washing_machine, nearby_bus_stop, nearby_cafe, nearby_clinic, nearby_entertainment, nearby_green_area, nearby_hospital, nearby_kindergarten, nearby_park, nearby_parking, nearby_playground, nearby_restaurant, nearby_school, nearby_shops, nearby_supermarket, near_metro_mentioned, commission, negotiable, published_date, date_scraped FROM clean
