-- Posts per whole UTC minute.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
timed AS (
  SELECT *, CASE WHEN sec_raw BETWEEN -62135596800 AND 253402300799 THEN sec_raw END AS sec FROM ev
)
SELECT make_timestamp((ms) * 1000000) AS window_start, make_timestamp((ms + 60) * 1000000) AS window_end, count(*) AS num
FROM (SELECT sec - ((sec % 60) + 60) % 60 AS ms FROM timed WHERE sec IS NOT NULL)
GROUP BY ms
