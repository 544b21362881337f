-- drop_sentinel_skus
SELECT * FROM cleaned WHERE SkuInfo <> 'Translation error: daily quota exceeded, try again later'
