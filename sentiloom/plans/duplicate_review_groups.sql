-- duplicate_review_groups
SELECT min(review_id) AS first_id, count(*) AS copies, count(DISTINCT review_id) AS ids,
  count(DISTINCT source_file) AS files FROM review_rows GROUP BY Name, Review, SkuInfo, Date, StarCount HAVING count(*) >= 2
