-- reviewer_rating_drift
WITH steps AS (
  SELECT account_id, review_id, Date, StarCount,
    abs(StarCount - lag(StarCount) OVER (PARTITION BY account_id ORDER BY Date, review_id)) AS step
  FROM cleaned JOIN review_accounts USING (review_id)
  WHERE account_id IS NOT NULL AND Date IS NOT NULL AND StarCount IS NOT NULL
)
SELECT account_id, count(*) AS reviews, min(Date) AS first_date, max(Date) AS last_date,
  first(StarCount ORDER BY Date, review_id) AS first_stars, last(StarCount ORDER BY Date, review_id) AS last_stars,
  last(StarCount ORDER BY Date, review_id) - first(StarCount ORDER BY Date, review_id) AS drift, max(step) AS largest_step
FROM steps GROUP BY account_id HAVING count(*) > 1
