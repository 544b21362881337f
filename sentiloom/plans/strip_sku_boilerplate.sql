-- strip_sku_boilerplate
SELECT input, trim(regexp_replace(regexp_replace(input, 'color|family', '', 'g'), '[ \t\n\x0b\f\r]+', ' ', 'g'), ' ') AS output FROM (SELECT DISTINCT SkuInfo AS input FROM review_rows) v
