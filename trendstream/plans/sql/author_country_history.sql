-- uses: post_authors, topic_countries
-- The longest runs of an author's posts from one country.
, seen AS (
  SELECT user_id, sec, first(country ORDER BY id DESC NULLS LAST, country DESC) AS country
  FROM placed GROUP BY user_id, sec
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sec)
            - row_number() OVER (PARTITION BY user_id, country ORDER BY sec) AS run
  FROM seen
),
periods AS (SELECT user_id, country, min(sec) AS start FROM runs GROUP BY user_id, country, run)
SELECT user_id, make_timestamp(start * 1000000) AS valid_from,
       make_timestamp(lead(start) OVER (PARTITION BY user_id ORDER BY start) * 1000000) AS valid_to, country
FROM periods
