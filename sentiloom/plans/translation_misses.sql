-- translation_misses
SELECT SkuInfo, count(*) AS reviews FROM cleaned
WHERE SkuInfo IS NOT NULL AND SkuInfo NOT IN (SELECT source_text FROM sku_translations) GROUP BY SkuInfo
