-- Hashtags of every sliding 10-minute window by their rise over the window a minute earlier.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
tags AS (
  SELECT sec_raw AS sec, unnest(HashtagEntities).Text AS hashtag
  FROM ev WHERE sec_raw BETWEEN -62135596800 AND 253402300799
),
counted AS (
  SELECT ws, hashtag, count(*) AS n
  FROM (SELECT (sec - ((sec % 60) + 60) % 60) - 60 * i AS ws, hashtag FROM tags, range(10) r(i))
  GROUP BY ws, hashtag
),
changes AS (
  SELECT coalesce(now.ws, before.ws + 60) AS ws,
         CASE WHEN now.ws IS NULL THEN before.hashtag ELSE now.hashtag END AS hashtag,
         coalesce(now.n, 0) AS num, coalesce(before.n, 0) AS previous
  FROM counted AS now FULL JOIN counted AS before
    ON now.ws = before.ws + 60 AND now.hashtag IS NOT DISTINCT FROM before.hashtag
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY num - previous DESC, hashtag ASC NULLS LAST) AS INTEGER) AS rank,
       hashtag, num, previous, num - previous AS delta
FROM changes
