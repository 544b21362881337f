-- variant_negative_terms
WITH toks AS (
  SELECT SkuInfo, unnest(list_transform(CASE WHEN len(p) <= 1 THEN p
     WHEN list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) IS NULL THEN []
     ELSE p[1:len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1] END, lambda t: coalesce(lex[t], t))) AS token
  FROM (SELECT SkuInfo, string_split_regex(lower(Review), '[ \t\n\x0b\f\r]') AS p FROM normalized
        WHERE StarCount IS NULL OR StarCount NOT IN (3, 4, 5)) s,
       (SELECT MAP(list(form), list(lemma)) AS lex FROM lemma_lexicon) m
),
counts AS (SELECT SkuInfo, token, count(*) AS count FROM toks WHERE token <> '' GROUP BY SkuInfo, token)
SELECT SkuInfo, CAST(rank AS INTEGER) AS rank, token, count FROM (
  SELECT *, row_number() OVER (PARTITION BY SkuInfo ORDER BY count DESC, token) AS rank FROM counts) r
WHERE rank <= 10
