-- uses: clean_listings
-- Each sale's price per m2 against its district's median, and its rank there.
SELECT listing_id, region, district, price_per_sqr, median AS district_median, n AS district_listings, price_per_sqr / median AS ratio,
       rank() OVER (PARTITION BY district ORDER BY price_per_sqr) AS district_rank
FROM sales JOIN (
    SELECT district, quantile_cont(price_per_sqr, 0.5) AS median, count(*) AS n FROM sales WHERE price_per_sqr IS NOT NULL GROUP BY district
) USING (district)
WHERE price_per_sqr IS NOT NULL
