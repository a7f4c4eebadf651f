-- uses: clean_listings
-- Quartiles, IQR and fences of total area over the rows just before the area filter.
SELECT 'total_area_m2' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       greatest(q1 - 1.5 * (q3 - q1), 10.0) AS applied_lower, 400.0 AS applied_upper
FROM (SELECT quantile_cont(total_area_m2, 0.25) AS q1, quantile_cont(total_area_m2, 0.75) AS q3 FROM named WHERE total_area_m2 IS NOT NULL)
