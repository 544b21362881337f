-- reviewer_activity
SELECT Name, count(*) AS reviews, count(DISTINCT SkuInfo) AS variants, min(Date) AS first_date,
  max(Date) AS last_date, avg(StarCount) AS avg_stars FROM cleaned WHERE Name IS NOT NULL GROUP BY Name
