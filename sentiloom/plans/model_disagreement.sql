-- model_disagreement
SELECT review_id, count(DISTINCT model) AS models, count(DISTINCT prediction) AS values,
  count(DISTINCT prediction) = 1 AS agree FROM review_predictions WHERE review_id IS NOT NULL AND prediction IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT model) >= 2
