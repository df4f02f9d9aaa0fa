-- ... and what the four sliding counts say of every window, closed or not.
, counted AS (
  SELECT 'total_tweet_count' AS result_table, sec, NULL AS label FROM placed
  UNION ALL SELECT 'nationality_counts', sec, country FROM placed
  UNION ALL SELECT 'hashtag_counts', sec, json_extract_string(unnest(tags), '$.Text') FROM placed
  UNION ALL SELECT 'ukrainian_hashtag_counts', sec, json_extract_string(unnest(tags), '$.Text')
            FROM placed WHERE country = 'Ukraine'
),
marks AS (
  SELECT max(sec) - 600 AS everyone, max(sec) FILTER (country = 'Ukraine') - 600 AS ukrainian
  FROM placed
),
windows AS (
  SELECT result_table, start, label, count(*) AS num,
         start + 600 <= any_value(CASE result_table WHEN 'ukrainian_hashtag_counts' THEN ukrainian
                                  ELSE everyone END) AS closed
  FROM (SELECT *, sec - ((sec % 60) + 60) % 60 - 60 * i AS start FROM counted, range(10) r(i)), marks
  GROUP BY result_table, start, label
)
