-- translate_columns
SELECT v.input, coalesce(t.english, v.input) AS output, t.source_text IS NOT NULL AS translated
FROM (SELECT DISTINCT SkuInfo AS input FROM cleaned) v LEFT JOIN sku_translations t ON v.input = t.source_text
