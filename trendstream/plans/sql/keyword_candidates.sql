-- Words of the posts that mention the tracked keyword, and how many other posts have them.
WITH numbered AS (
  SELECT list_distinct(regexp_extract_all(lower(Text), '[\p{L}\p{N}]+')) AS words FROM posts
),
marked AS (SELECT words, coalesce(list_contains(words, 'ukraine'), false) AS tracked FROM numbered),
sizes AS (SELECT count(*) AS everyone, count(*) FILTER (tracked) AS tracked FROM marked),
counted AS (
  SELECT word, count(*) FILTER (tracked) AS tracked, count(*) FILTER (NOT tracked) AS missed
  FROM (SELECT unnest(words) AS word, tracked FROM marked) GROUP BY word
)
SELECT word, c.tracked, missed,
       CAST(c.tracked AS DOUBLE) * everyone / (CAST(c.tracked + missed AS DOUBLE) * s.tracked) AS lift
FROM counted c, sizes s WHERE word <> 'ukraine' AND c.tracked > 0
