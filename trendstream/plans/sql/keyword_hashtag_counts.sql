-- Hashtag occurrences of keyword posts per sliding 10-minute window.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
timed AS (
  SELECT *, CASE WHEN sec_raw BETWEEN -62135596800 AND 253402300799 THEN sec_raw END AS sec FROM ev
),
kw AS (SELECT * FROM timed WHERE list_contains(regexp_extract_all(lower(Text), '[\p{L}\p{N}]+'), 'ukraine')),
tags AS (
  SELECT sec, unnest(HashtagEntities).Text AS hashtag FROM kw WHERE sec IS NOT NULL
)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end, hashtag, count(*) AS num
FROM (SELECT (sec - ((sec % 60) + 60) % 60) - 60 * i AS ws, hashtag FROM tags, range(10) r(i))
GROUP BY ws, hashtag
