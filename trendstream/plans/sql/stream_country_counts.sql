-- Closed sliding windows of the status topic replayed as one batch: posts per author country.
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
gaz AS (
  SELECT DISTINCT name, CASE WHEN kind = 'country' THEN 0 ELSE 1 END AS kind_rank, country, priority,
         len(string_split(name, ' ')) AS n
  FROM gazetteer
),
locs AS (SELECT DISTINCT loc FROM timed),
toks AS (
  SELECT loc, regexp_extract_all(lower(loc), '[\p{L}\p{N}]+') AS t FROM locs WHERE loc IS NOT NULL
),
starts AS (SELECT loc, t, unnest(range(1, len(t) + 1)) AS s FROM toks),
lens AS (SELECT unnest(range(1, (SELECT max(n) FROM gaz) + 1)) AS n),
grams AS (
  SELECT loc, s, lens.n AS n, array_to_string(t[s:s + lens.n - 1], ' ') AS gram
  FROM starts, lens WHERE s + lens.n - 1 <= len(t)
),
matches AS (
  SELECT g.loc, g.s, g.s + g.n AS e, z.kind_rank, z.priority, z.country
  FROM grams g JOIN gaz z ON g.gram = z.name
),
kept AS (
  SELECT * FROM matches m
  WHERE NOT EXISTS (SELECT 1 FROM matches o
                    WHERE o.loc = m.loc AND o.s <= m.s AND o.e >= m.e AND (o.e - o.s) > (m.e - m.s))
),
best AS (
  SELECT loc, country FROM (
    SELECT loc, country,
           row_number() OVER (PARTITION BY loc ORDER BY kind_rank, s, priority, country) AS rn
    FROM kept) WHERE rn = 1
),
country_of AS (
  SELECT l.loc, COALESCE(b.country, 'Unknown') AS country
  FROM locs l LEFT JOIN best b ON l.loc = b.loc
),
p AS (SELECT sec, COALESCE(c.country, 'Unknown') AS country FROM timed t LEFT JOIN country_of c ON t.loc = c.loc),
per AS (SELECT ws, country, count(*) AS num
        FROM (SELECT (sec - ((sec % 60) + 60) % 60) - 60 * i AS ws, country FROM p, range(10) r(i)) GROUP BY ws, country)
SELECT num, make_timestamp((ws) * 1000000) AS start, make_timestamp((ws + 600) * 1000000) AS "end", make_timestamp((ws) * 1000000) AS min_start, country AS nationality
FROM per, clock WHERE ws + 600 <= clock.w
