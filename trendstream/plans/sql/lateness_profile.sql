-- uses: topic_posts
, late AS (
  SELECT greatest(coalesce((SELECT max(sec) FROM timed o WHERE o.delivered < t.delivered) - sec, 0), 0)
           // 60 AS late_minutes
  FROM timed t
)
SELECT late_minutes, count(*) AS posts,
       CAST(sum(count(*)) OVER (ORDER BY late_minutes) AS DOUBLE) / sum(count(*)) OVER () AS covered
FROM late GROUP BY late_minutes
