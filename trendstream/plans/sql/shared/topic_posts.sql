-- The status topic's messages that have an event time.
WITH valid AS (
  SELECT "partition", "offset", "timestamp" AS delivered, decode(value) AS v FROM topic_records
  WHERE topic = 'tweets' AND value IS NOT NULL AND octet_length(value) > 0
    AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
created AS (
  SELECT *, CASE WHEN json_type(v, '$.CreatedAt') IN ('UBIGINT', 'BIGINT')
                 THEN CAST(json_extract(v, '$.CreatedAt') AS BIGINT) END AS created_at
  FROM valid
),
timed AS (
  SELECT "partition", "offset", delivered,
         CASE WHEN created_at >= 0 THEN created_at // 1000 ELSE -((-created_at) // 1000) END AS sec,
         CASE WHEN json_type(v, '$.Id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(v, '$.Id') AS BIGINT) END AS id,
         CASE WHEN json_type(v, '$.User') = 'OBJECT'
              THEN json_extract_string(v, '$.User.Location') END AS loc,
         CASE WHEN json_type(v, '$.HashtagEntities') = 'ARRAY'
              THEN CAST(json_extract(v, '$.HashtagEntities') AS JSON[]) END AS tags
  FROM created WHERE created_at IS NOT NULL
)
