-- ... and their authors' countries.
, gaz AS (
  SELECT DISTINCT name, kind <> 'country' AS no_country, country, priority,
         len(string_split(name, ' ')) AS n
  FROM gazetteer
),
words AS (
  SELECT loc, regexp_extract_all(lower(loc), '[\p{L}\p{N}]+') AS t
  FROM (SELECT DISTINCT loc FROM timed WHERE loc IS NOT NULL)
),
matches AS (
  SELECT loc, s, s + n AS e, no_country, priority, country
  FROM (SELECT loc, t, unnest(range(1, len(t) + 1)) AS s FROM words)
  JOIN gaz ON array_to_string(t[s:s + n - 1], ' ') = name AND s + n - 1 <= len(t)
),
best AS (
  SELECT loc, first(country ORDER BY no_country, s, priority, country) AS country
  FROM matches m
  WHERE NOT EXISTS (SELECT 1 FROM matches o
                    WHERE o.loc = m.loc AND o.s <= m.s AND o.e >= m.e AND o.e - o.s > m.e - m.s)
  GROUP BY loc
),
placed AS (
  SELECT timed.*, coalesce(country, 'Unknown') AS country FROM timed LEFT JOIN best USING (loc)
)
