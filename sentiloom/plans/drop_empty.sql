-- drop_empty
SELECT * FROM review_rows WHERE length(Review) > 0
