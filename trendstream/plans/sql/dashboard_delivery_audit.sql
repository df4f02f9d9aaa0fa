-- uses: topic_posts, topic_countries
, known AS (
  SELECT refresh_id, panel, sec, len(tags) > 0 OR panel IN ('total', 'top_countries') AS counts
  FROM panel_refreshes JOIN placed ON delivered <= issued_at
  WHERE panel <> 'per_minute' AND (panel <> 'country_hashtags' OR country = 'Ukraine')
),
marks AS (
  SELECT refresh_id, (max(sec) - 600) - (((max(sec) - 600) % 60) + 60) % 60 AS closed
  FROM known GROUP BY refresh_id
),
views AS (
  SELECT refresh_id, least(any_value(closed), max(sec) - ((max(sec) % 60) + 60) % 60 + 600) - 600 AS start,
         600 AS size
  FROM known JOIN marks USING (refresh_id) WHERE counts AND sec < closed GROUP BY refresh_id
  UNION ALL
  SELECT DISTINCT refresh_id, sec - ((sec % 60) + 60) % 60 AS minute, 60
  FROM panel_refreshes, timed
  WHERE panel = 'per_minute' AND epoch_us(range_from) <= (sec - ((sec % 60) + 60) % 60) * 1000000
    AND epoch_us(range_to) >= (sec - ((sec % 60) + 60) % 60) * 1000000
),
labelled AS (
  SELECT unnest(['total', 'per_minute']) AS panel, NULL AS label, sec, delivered FROM placed
  UNION ALL SELECT 'top_countries', country, sec, delivered FROM placed
  UNION ALL SELECT 'hashtags', json_extract_string(unnest(tags), '$.Text'), sec, delivered FROM placed
  UNION ALL SELECT 'country_hashtags', json_extract_string(unnest(tags), '$.Text'), sec, delivered
            FROM placed WHERE country = 'Ukraine'
)
SELECT refresh_id, make_timestamp(start * 1000000) AS window_start, label,
       count(*) FILTER (delivered <= issued_at) AS shown_num, count(*) AS final_num
FROM views JOIN panel_refreshes USING (refresh_id) JOIN labelled USING (panel)
WHERE sec >= start AND sec < start + size
GROUP BY refresh_id, start, label
