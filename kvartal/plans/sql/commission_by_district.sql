-- uses: clean_listings
-- Commission count and rate per district of Tashkent Region, top 15 by count marked.
WITH g AS (SELECT district, count(*) AS listings, coalesce(sum(commission), 0) AS commission_count, 100.0 * avg(commission) AS commission_rate
           FROM sales WHERE region = 'Tashkent Region' AND district IS NOT NULL GROUP BY district)
SELECT district, listings, CAST(commission_count AS BIGINT) AS commission_count, commission_rate,
       row_number() OVER (ORDER BY commission_count DESC, district) <= 15 AS in_top FROM g
