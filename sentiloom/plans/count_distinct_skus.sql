-- count_distinct_skus
SELECT count(DISTINCT SkuInfo) AS distinct_count FROM cleaned
