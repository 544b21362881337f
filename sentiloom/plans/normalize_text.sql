-- normalize_text
SELECT * FROM normalized
