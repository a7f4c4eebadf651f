-- Every row whose listing_id (null counted as one value) occurs more than once.
WITH sizes AS (SELECT listing_id, count(*) AS copies FROM listing_log GROUP BY listing_id HAVING count(*) > 1)
SELECT l.*, s.copies
FROM listing_log l JOIN sizes s ON l.listing_id IS NOT DISTINCT FROM s.listing_id
