-- drop_missing
SELECT * FROM review_rows WHERE review_id IS NOT NULL AND source_file IS NOT NULL AND Name IS NOT NULL AND Review IS NOT NULL AND SkuInfo IS NOT NULL AND Date IS NOT NULL AND StarCount IS NOT NULL
