-- Posts per 10-minute window sliding by one minute.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
timed AS (
  SELECT *, CASE WHEN sec_raw BETWEEN -62135596800 AND 253402300799 THEN sec_raw END AS sec FROM ev
)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end, count(*) AS num
FROM (SELECT (sec - ((sec % 60) + 60) % 60) - 60 * i AS ws FROM timed, range(10) r(i) WHERE sec IS NOT NULL)
GROUP BY ws
