-- lowercase_text
SELECT input, lower(input) AS output FROM (SELECT DISTINCT Review AS input FROM review_rows) v
