-- Sliding totals let through by an in-order replay, one micro-batch per broker minute.
WITH msgs AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS v FROM topic_records
  WHERE topic = 'tweets' AND value IS NOT NULL AND octet_length(value) > 0
),
valid AS (SELECT * FROM msgs WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
parsed AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_type(v, '$.CreatedAt') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(v, '$.CreatedAt') AS BIGINT) END AS created_at,
         CASE WHEN json_type(v, '$.User') = 'OBJECT' THEN json_extract_string(v, '$.User.Location') END
           AS loc,
         CASE WHEN json_type(v, '$.HashtagEntities') = 'ARRAY'
              THEN CAST(json_extract(v, '$.HashtagEntities') AS JSON[]) END AS tags
  FROM valid
),
timed AS (
  SELECT *, CASE WHEN created_at >= 0 THEN created_at // 1000 ELSE -((-created_at) // 1000) END AS sec
  FROM parsed WHERE created_at IS NOT NULL
),
rec AS (SELECT sec, (epoch_us("timestamp") // 60000000) * 60 AS batch FROM timed),
bm AS (SELECT batch, max(sec) AS m FROM rec GROUP BY batch),
wm AS (SELECT b.batch, (SELECT max(p.m) FROM bm p WHERE p.batch < b.batch) - 600 AS w FROM bm b),
fin AS (SELECT max(sec) - 600 AS w FROM rec),
win AS (
  SELECT (r.sec - ((r.sec % 60) + 60) % 60) - 60 * i AS ws, wm.w
  FROM rec r JOIN wm ON r.batch = wm.batch, range(10) t(i)
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end,
       count(*) AS num
FROM win, fin
WHERE (win.w IS NULL OR ws + 600 > win.w) AND ws + 600 <= fin.w
GROUP BY ws
