-- The ten most used hashtags of every sliding 10-minute window.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
timed AS (
  SELECT *, CASE WHEN sec_raw BETWEEN -62135596800 AND 253402300799 THEN sec_raw END AS sec FROM ev
),
tags AS (
  SELECT sec, "User".Location AS loc, unnest(HashtagEntities).Text AS hashtag
  FROM timed WHERE sec IS NOT NULL
),
per AS (
  SELECT ws, hashtag, count(*) AS num
  FROM (SELECT (sec - ((sec % 60) + 60) % 60) - 60 * i AS ws, hashtag FROM tags, range(10) r(i))
  GROUP BY ws, hashtag
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY num DESC, hashtag ASC NULLS LAST) AS rank
  FROM per
)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank,
       hashtag, num
FROM ranked WHERE rank <= 10
