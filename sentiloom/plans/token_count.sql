-- token_count
SELECT review_id, CAST(len(CASE WHEN len(p) <= 1 THEN p
     WHEN list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) IS NULL THEN []
     ELSE p[1:len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1] END) AS INTEGER) AS number_of_tokens
FROM (SELECT review_id, string_split_regex(lower(Review), '[ \t\n\x0b\f\r]') AS p FROM cleaned) s
