-- uses: clean_listings
-- Five dearest (n > 20) and five cheapest (n > 30) districts by median price per m2.
WITH g AS (SELECT district, count(price_per_sqr) AS n, quantile_cont(price_per_sqr, 0.5) AS median_price_per_sqr
           FROM sales WHERE district IS NOT NULL GROUP BY district)
SELECT 'dearest' AS side, CAST(row_number() OVER (ORDER BY median_price_per_sqr DESC, district) AS INTEGER) AS rank,
       district, median_price_per_sqr, n FROM g WHERE n > 20 QUALIFY rank <= 5
UNION ALL
SELECT 'cheapest', CAST(row_number() OVER (ORDER BY median_price_per_sqr ASC, district) AS INTEGER),
       district, median_price_per_sqr, n FROM g WHERE n > 30 QUALIFY row_number() OVER (ORDER BY median_price_per_sqr ASC, district) <= 5
