-- drop_duplicates
SELECT DISTINCT * FROM review_rows
