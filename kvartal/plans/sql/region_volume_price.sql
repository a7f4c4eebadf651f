-- uses: clean_listings
-- Top 10 regions by sale listings with their median sale price in USD.
SELECT CAST(row_number() OVER (ORDER BY listings DESC, region) AS INTEGER) AS rank, region, listings, median_price_usd
FROM (SELECT region, count(*) AS listings, quantile_cont(price_usd, 0.5) AS median_price_usd
      FROM sales WHERE region IS NOT NULL GROUP BY region)
QUALIFY rank <= 10
