-- uses: clean_listings
-- Listings per seller type and region, with the shares that negotiate the price and charge commission.
SELECT seller_type, region, count(*) AS listings, 100 * avg(negotiable) AS negotiable_share, 100 * avg(commission) AS commission_share
FROM clean WHERE seller_type IS NOT NULL AND region IS NOT NULL GROUP BY seller_type, region
