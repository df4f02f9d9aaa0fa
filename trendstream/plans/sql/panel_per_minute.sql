-- Posts per minute over the last hour before the feed's clock.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
timed AS (
  SELECT *, CASE WHEN sec_raw BETWEEN -62135596800 AND 253402300799 THEN sec_raw END AS sec FROM ev
),
base AS (SELECT sec FROM timed WHERE sec IS NOT NULL),
clock AS (SELECT max(sec) AS hi FROM base),
per AS (SELECT sec - ((sec % 60) + 60) % 60 AS ms, count(*) AS value FROM base GROUP BY 1)
SELECT make_timestamp((ms) * 1000000) AS time, value FROM per, clock
WHERE ms >= clock.hi - 3600 AND ms <= clock.hi
ORDER BY time
