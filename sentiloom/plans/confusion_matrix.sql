-- confusion_matrix
WITH p AS (SELECT DISTINCT pred_id, review_id, model, prediction FROM review_predictions WHERE review_id IS NOT NULL AND prediction IS NOT NULL),
lab AS (SELECT review_id, CASE WHEN max(StarCount) IN (4, 5) THEN 2 WHEN max(StarCount) = 3 THEN 1 ELSE 0 END AS label FROM review_rows GROUP BY review_id),
e AS (SELECT p.model, lab.label, CAST(p.prediction AS INTEGER) AS predicted FROM p JOIN lab ON p.review_id = lab.review_id),
cm AS (SELECT model, label, predicted, count(*) AS count FROM e GROUP BY ALL),
cls AS (SELECT model, class, sum(support) AS support, sum(pred_n) AS pred_n, sum(correct) AS correct FROM (
    SELECT model, label AS class, count AS support, 0 AS pred_n, CASE WHEN label = predicted THEN count ELSE 0 END AS correct FROM cm
    UNION ALL SELECT model, predicted, 0, count, 0 FROM cm) u GROUP BY model, class),
pr AS (SELECT model, class, support, correct,
    CASE WHEN pred_n > 0 THEN correct / pred_n ELSE 0.0 END AS precision,
    CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall FROM cls),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr)
SELECT model, CAST(label AS INTEGER) AS label, predicted, count FROM cm
