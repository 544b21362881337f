-- abbreviation_hits
SELECT a.original, count(t.tok) AS hits
FROM (SELECT DISTINCT original FROM abbreviations) a
LEFT JOIN (SELECT unnest(regexp_extract_all(regexp_replace(lower(Review), '[A-Za-z0-9_]*[0-9][A-Za-z0-9_]*', '', 'g'),
    '[^ \t\n\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS tok FROM cleaned) t
ON a.original = t.tok GROUP BY a.original
