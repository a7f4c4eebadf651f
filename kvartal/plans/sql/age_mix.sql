-- uses: clean_listings
-- Share of new, middle-aged and old buildings among listings with an age.
WITH c AS (SELECT CASE WHEN age BETWEEN 1 AND 10 THEN 'new' WHEN age BETWEEN 11 AND 30 THEN 'middle' ELSE 'old' END AS category
           FROM clean WHERE age IS NOT NULL)
SELECT category, count(*) AS n, round_even(100.0 * count(*) / (SELECT count(*) FROM c) * 10, 0) / 10 AS share FROM c GROUP BY category
