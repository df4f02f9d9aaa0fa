-- Closed sliding windows of the status topic replayed as one batch: hashtag occurrences.
WITH msgs AS (
  SELECT "partition", "offset", decode(value) AS v FROM topic_records
  WHERE topic = 'tweets' AND value IS NOT NULL AND octet_length(value) > 0
),
valid AS (SELECT * FROM msgs WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
parsed AS (
  SELECT "partition", "offset",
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
clock AS (SELECT max(sec) - 600 AS w FROM timed),
tags AS (
  SELECT sec, loc, json_extract_string(unnest(tags), '$.Text') AS hashtag FROM timed
),
per AS (SELECT ws, hashtag, count(*) AS num
        FROM (SELECT (sec - ((sec % 60) + 60) % 60) - 60 * i AS ws, hashtag FROM tags, range(10) r(i)) GROUP BY ws, hashtag)
SELECT num, make_timestamp((ws) * 1000000) AS start, make_timestamp((ws + 600) * 1000000) AS "end", make_timestamp((ws) * 1000000) AS min_start, hashtag
FROM per, clock WHERE ws + 600 <= clock.w
