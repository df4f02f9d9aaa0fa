-- Hashtag occurrences per sliding 10-minute window over posts from Ukraine.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
timed AS (
  SELECT *, CASE WHEN sec_raw BETWEEN -62135596800 AND 253402300799 THEN sec_raw END AS sec FROM ev
),
gaz AS (
  SELECT DISTINCT name, CASE WHEN kind = 'country' THEN 0 ELSE 1 END AS kind_rank, country, priority,
         len(string_split(name, ' ')) AS n
  FROM gazetteer
),
locs AS (SELECT DISTINCT "User".Location AS loc FROM posts),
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
tags AS (
  SELECT sec, "User".Location AS loc, unnest(HashtagEntities).Text AS hashtag
  FROM timed WHERE sec IS NOT NULL
),
p AS (SELECT sec, hashtag
      FROM tags t LEFT JOIN country_of c ON t.loc = c.loc
      WHERE COALESCE(c.country, 'Unknown') = 'Ukraine')
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end, hashtag, count(*) AS num
FROM (SELECT (sec - ((sec % 60) + 60) % 60) - 60 * i AS ws, hashtag FROM p, range(10) r(i))
GROUP BY ws, hashtag
