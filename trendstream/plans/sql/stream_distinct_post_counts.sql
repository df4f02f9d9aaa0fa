-- uses: topic_posts
, posts AS (
  SELECT DISTINCT id, sec, CASE WHEN id IS NULL THEN ("partition", "offset") END AS message FROM timed
)
SELECT make_timestamp(start * 1000000) AS window_start,
       make_timestamp((start + 600) * 1000000) AS window_end, count(*) AS num
FROM (SELECT sec - ((sec % 60) + 60) % 60 - 60 * i AS start FROM posts, range(10) r(i))
WHERE start + 600 <= (SELECT max(sec) - 600 FROM timed)
GROUP BY start
