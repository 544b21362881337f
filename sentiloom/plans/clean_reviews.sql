-- clean_reviews
SELECT * FROM cleaned
