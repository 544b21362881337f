-- remove_stop_words
SELECT input, array_to_string(list_filter(
    regexp_extract_all(input, '[^ \t\n\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
    lambda t: lower(t) NOT IN ('a', 'an', 'and', 'as', 'at', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on', 'or',
                               'that', 'the', 'this', 'to', 'was', 'which', 'with')), ' ') AS output
FROM (SELECT DISTINCT Review AS input FROM review_rows) v
