-- map_emoji
SELECT input, regexp_replace(list_reduce(
    (SELECT coalesce(list(struct_pack(e := emoji, r := replacement) ORDER BY position), []) FROM emoji_map),
    lambda acc, x: replace(acc, x.e, x.r), input), '[^\x00-\x7F]', '', 'g') AS output
FROM (SELECT DISTINCT Review AS input FROM review_rows) v
