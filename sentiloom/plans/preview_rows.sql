-- preview_rows
SELECT * FROM cleaned ORDER BY review_id LIMIT 3
