-- sort_by_stars
SELECT review_id, StarCount, row_number() OVER (ORDER BY StarCount ASC NULLS FIRST, review_id) AS position FROM cleaned
