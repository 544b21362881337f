-- emoji_usage
SELECT e.position, e.emoji,
  count(*) FILTER (WHERE strpos(c.Review, e.emoji) > 0) AS reviews,
  CAST(coalesce(sum((length(c.Review) - length(replace(c.Review, e.emoji, ''))) // length(e.emoji)), 0) AS BIGINT) AS occurrences
FROM emoji_map e LEFT JOIN cleaned c ON true GROUP BY e.position, e.emoji
