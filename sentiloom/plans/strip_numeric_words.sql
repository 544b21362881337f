-- strip_numeric_words
SELECT input, regexp_replace(input, '[A-Za-z0-9_]*[0-9][A-Za-z0-9_]*', '', 'g') AS output FROM (SELECT DISTINCT Review AS input FROM review_rows) v
