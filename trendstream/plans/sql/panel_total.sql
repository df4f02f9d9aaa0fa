-- Posts in the latest closed 10-minute window, stamped with the feed's clock.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
timed AS (
  SELECT *, CASE WHEN sec_raw BETWEEN -62135596800 AND 253402300799 THEN sec_raw END AS sec FROM ev
),
base AS (SELECT sec, TRUE AS qualifies FROM timed WHERE sec IS NOT NULL),
bounds AS (
  SELECT max(sec) AS latest, max(sec) - 600 AS w,
         (max(sec) - 600) - (((max(sec) - 600) % 60) + 60) % 60 AS e0
  FROM base
),
prior AS (
  SELECT max(sec) AS t FROM base, bounds WHERE qualifies AND sec < bounds.e0
),
chosen AS (
  SELECT least(bounds.e0, prior.t - ((prior.t % 60) + 60) % 60 + 600) AS we, bounds.latest
  FROM bounds, prior WHERE prior.t IS NOT NULL
)
SELECT make_timestamp((chosen.latest) * 1000000) AS time, count(*) AS value, make_timestamp((chosen.we - 600) * 1000000) AS window_start,
       make_timestamp((chosen.we) * 1000000) AS window_end
FROM base, chosen WHERE base.sec >= chosen.we - 600 AND base.sec < chosen.we
GROUP BY chosen.latest, chosen.we
