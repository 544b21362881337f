-- distinct_skus
SELECT DISTINCT SkuInfo FROM cleaned
