-- Every span of minutes between two uses of a hashtag compared; the best one per hashtag.
WITH used AS (
  SELECT hashtag, sec - ((sec % 60) + 60) % 60 AS minute
  FROM (SELECT CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec,
               unnest(HashtagEntities).Text AS hashtag FROM posts)
  WHERE hashtag IS NOT NULL AND sec BETWEEN -62135596800 AND 253402300799
),
own AS (
  SELECT hashtag, minute, sum(count(*)) OVER (PARTITION BY hashtag ORDER BY minute) AS upto, count(*) AS n
  FROM used GROUP BY hashtag, minute
),
flow AS (SELECT minute, sum(count(*)) OVER (ORDER BY minute) AS upto, count(*) AS n FROM used GROUP BY minute),
ends AS (
  SELECT hashtag, minute, own.upto, own.upto - own.n AS before, flow.upto AS all_upto,
         flow.upto - flow.n AS all_before, max(own.upto) OVER (PARTITION BY hashtag) AS total,
         (SELECT count(*) FROM used) AS overall
  FROM own JOIN flow USING (minute)
),
spans AS (
  SELECT a.hashtag, a.minute AS first, b.minute AS last, b.upto - a.before AS num, a.total,
         b.all_upto - a.all_before AS around, a.overall
  FROM ends a JOIN ends b ON a.hashtag = b.hashtag AND a.minute <= b.minute
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag
                               ORDER BY num * overall - around * total DESC, first, last) AS place
  FROM spans
)
SELECT hashtag, make_timestamp(first * 1000000) AS burst_start,
       make_timestamp((last + 60) * 1000000) AS burst_end, CAST(num AS BIGINT) AS num,
       CAST(total AS BIGINT) AS total,
       CAST(num AS DOUBLE) / CAST(total AS DOUBLE) - CAST(around AS DOUBLE) / CAST(overall AS DOUBLE) AS score
FROM ranked WHERE place = 1
