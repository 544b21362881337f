-- strip_punctuation
SELECT input, regexp_replace(regexp_replace(input, '\B_\B', ' ', 'g'), '[^A-Za-z0-9_ \t\n\x0b\f\r]', ' ', 'g') AS output FROM (SELECT DISTINCT Review AS input FROM review_rows) v
