-- expand_abbreviations
SELECT input, array_to_string(list_transform(
    regexp_extract_all(input, '[^ \t\n\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
    lambda t: coalesce(abbr[t], t)), ' ') AS output
FROM (SELECT DISTINCT Review AS input FROM review_rows) v, (SELECT MAP(list(original), list(translation)) AS abbr FROM (SELECT original, arg_max(translation, line_no) AS translation FROM abbreviations GROUP BY original)) m
