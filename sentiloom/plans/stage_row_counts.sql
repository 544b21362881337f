-- stage_row_counts
SELECT 'raw' AS stage, count(*) AS rows FROM review_rows
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'normalised', count(*) FROM normalized
UNION ALL SELECT 'non_neutral', count(*) FROM normalized WHERE StarCount IS DISTINCT FROM 3
