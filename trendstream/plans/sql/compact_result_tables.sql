-- uses: topic_posts, topic_countries, window_counts
, results AS (
  SELECT result_table, start, start + 600 AS finish, label, num FROM windows WHERE closed
  UNION ALL
  SELECT 'tweet_counts_per_minute', sec - ((sec % 60) + 60) % 60 AS start, start + 60, NULL, count(*)
  FROM timed GROUP BY start
)
SELECT result_table, make_timestamp(start * 1000000) AS window_start,
       make_timestamp(finish * 1000000) AS window_end, label, num
FROM results
QUALIFY finish > max(finish) OVER (PARTITION BY result_table) - 3600
