-- lemmatize
SELECT input, list_transform(CASE WHEN len(p) <= 1 THEN p
     WHEN list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) IS NULL THEN []
     ELSE p[1:len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1] END, lambda t: coalesce(lex[t], t)) AS lemmas
FROM (SELECT input, string_split_regex(lower(input), '[ \t\n\x0b\f\r]') AS p FROM (SELECT DISTINCT Review AS input FROM cleaned) v) s, (SELECT MAP(list(form), list(lemma)) AS lex FROM lemma_lexicon) m
