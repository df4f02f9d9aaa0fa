-- Every hashtag of the latest closed window, ranked, stamped with the feed's clock.
WITH ev AS (
  SELECT *, CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec_raw
  FROM posts
),
timed AS (
  SELECT *, CASE WHEN sec_raw BETWEEN -62135596800 AND 253402300799 THEN sec_raw END AS sec FROM ev
),
base AS (SELECT sec, len(HashtagEntities) > 0 AS qualifies, HashtagEntities FROM timed
         WHERE sec IS NOT NULL),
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
),
occ AS (
  SELECT unnest(b.HashtagEntities).Text AS value FROM base b, chosen
  WHERE b.sec >= chosen.we - 600 AND b.sec < chosen.we
),
per AS (SELECT value, count(*) AS metric FROM occ GROUP BY value)
SELECT (SELECT make_timestamp((latest) * 1000000) FROM chosen) AS time, CAST(rank AS INTEGER) AS rank, value, metric FROM (
  SELECT *, row_number() OVER (ORDER BY metric DESC, value ASC NULLS LAST) AS rank FROM per)
