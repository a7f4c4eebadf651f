-- uses: clean_listings
-- Least-squares line of sale price on ceiling height at 100 even heights.
WITH f AS (SELECT regr_slope(price_usd, ceiling_height) AS slope, regr_intercept(price_usd, ceiling_height) AS intercept,
                  min(ceiling_height) AS lo, max(ceiling_height) AS hi, count(DISTINCT ceiling_height) AS nx
           FROM sales WHERE ceiling_height IS NOT NULL AND price_usd IS NOT NULL)
SELECT CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 99.0 AS x, slope * (lo + i * (hi - lo) / 99.0) + intercept AS y, slope, intercept
FROM f, range(100) t(i) WHERE nx >= 2
