WITH numbered AS (SELECT row_number() OVER () AS post, HashtagEntities AS tags FROM posts),
tagged AS (
  SELECT DISTINCT post, tag
  FROM (SELECT post, unnest(list_transform(tags, lambda t: t.Text)) AS tag FROM numbered)
  WHERE tag IS NOT NULL
),
single AS (SELECT tag, count(*) AS posts FROM tagged GROUP BY tag),
pairs AS (
  SELECT a.tag AS hashtag_a, b.tag AS hashtag_b, count(*) AS together
  FROM tagged a JOIN tagged b ON a.post = b.post AND a.tag < b.tag GROUP BY ALL
)
SELECT hashtag_a, hashtag_b, together, x.posts AS posts_a, y.posts AS posts_b,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT post) FROM tagged)
         / (CAST(x.posts AS DOUBLE) * y.posts) AS lift
FROM pairs JOIN single x ON x.tag = hashtag_a JOIN single y ON y.tag = hashtag_b
