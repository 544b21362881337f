-- copied_reviews
WITH posted AS (
  SELECT review_id, account_id,
    first(account_id) OVER (PARTITION BY n.Review ORDER BY n.Date NULLS LAST, review_id) AS source
  FROM normalized n JOIN cleaned c USING (review_id) JOIN review_accounts USING (review_id)
  WHERE account_id IS NOT NULL AND len(regexp_extract_all(n.Review, '\S+')) >= 5
    AND lower(c.Review) <> 'translation error: daily quota exceeded, try again later'
)
SELECT account_id, count(*) AS reviews, count(*) FILTER (WHERE source <> account_id) AS copied,
  count(DISTINCT source) FILTER (WHERE source <> account_id) AS sources
FROM posted GROUP BY account_id HAVING copied > 0
