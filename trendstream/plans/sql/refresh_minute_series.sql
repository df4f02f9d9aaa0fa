-- Minute counts inside each per-minute refresh's range.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
timed AS (
  SELECT *, CASE WHEN sec_raw BETWEEN -62135596800 AND 253402300799 THEN sec_raw END AS sec FROM ev
),
per AS (SELECT sec - ((sec % 60) + 60) % 60 AS ms, count(*) AS value FROM timed
        WHERE sec IS NOT NULL GROUP BY 1),
r AS (SELECT refresh_id, epoch_us(range_from) AS f, epoch_us(range_to) AS t FROM panel_refreshes
      WHERE panel = 'per_minute' AND range_from IS NOT NULL AND range_to IS NOT NULL
        AND range_from <= range_to)
SELECT r.refresh_id, make_timestamp((per.ms) * 1000000) AS time, per.value
FROM r JOIN per ON per.ms * 1000000 >= r.f AND per.ms * 1000000 <= r.t
