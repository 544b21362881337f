-- normalize_skus
SELECT review_id, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(SkuInfo), '\B_\B', ' ', 'g'),
      '[^A-Za-z0-9_ \t\n\x0b\f\r]', ' ', 'g'), 'color|family', '', 'g'), '[ \t\n\x0b\f\r]+', ' ', 'g'), ' ') AS SkuInfo FROM cleaned
