-- uses: topic_posts, topic_countries, window_counts
SELECT result_table, make_timestamp(start * 1000000) AS window_start,
       make_timestamp((start + 600) * 1000000) AS window_end, label, num, closed
FROM windows
