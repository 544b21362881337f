-- Normalised reviews: translated variants, cleaned review text, stop words removed, sentinel variants dropped.
SELECT review_id, Name, Review, SkuInfo, Date, StarCount FROM (
  SELECT review_id, Name,
    array_to_string(list_filter(
      regexp_extract_all(Review, '[^ \t\n\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
      lambda t: lower(t) NOT IN ('a', 'an', 'and', 'as', 'at', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on', 'or',
                                 'that', 'the', 'this', 'to', 'was', 'which', 'with')), ' ') AS Review,
    SkuInfo, Date, StarCount
  FROM (
    SELECT review_id, trim(Name, ' ') AS Name,
      trim(regexp_replace(
        list_reduce(
          (SELECT coalesce(list(struct_pack(e := emoji, r := replacement) ORDER BY position), []) FROM emoji_map),
          lambda acc, x: replace(acc, x.e, x.r),
          regexp_replace(regexp_replace(
            array_to_string(list_transform(
              regexp_extract_all(regexp_replace(lower(Review), '[A-Za-z0-9_]*[0-9][A-Za-z0-9_]*', '', 'g'),
                '[^ \t\n\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
              lambda t: coalesce(abbr[t], t)), ' '),
            '\B_\B', ' ', 'g'), '[^A-Za-z0-9_ \t\n\x0b\f\r]', ' ', 'g')),
        '[^\x00-\x7F]', '', 'g'), ' ') AS Review,
      trim(lower(coalesce(tr.english, c.SkuInfo)), ' ') AS SkuInfo, Date, StarCount
    FROM cleaned c LEFT JOIN sku_translations tr ON c.SkuInfo = tr.source_text, (SELECT MAP(list(original), list(translation)) AS abbr FROM (SELECT original, arg_max(translation, line_no) AS translation FROM abbreviations GROUP BY original)) m
  ) t
  WHERE length(Review) > 0
) n
WHERE SkuInfo IS NOT NULL AND SkuInfo <> 'translation error: daily quota exceeded, try again later'
