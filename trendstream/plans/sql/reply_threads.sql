-- Threads by repeated spreading of the smallest id along replies.
WITH RECURSIVE links AS (
  SELECT DISTINCT Id AS a, InReplyToStatusId AS b FROM posts
  WHERE InReplyToStatusId >= 0 AND InReplyToStatusId <> Id
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT a AS id, a AS other FROM both_ways
  UNION SELECT reached.id, both_ways.b FROM reached JOIN both_ways ON reached.other = both_ways.a
),
threads AS (SELECT id, min(other) AS thread_id FROM reached GROUP BY id)
SELECT thread_id, count(DISTINCT posts.Id) AS posts, count(DISTINCT posts."User".Id) AS authors,
       make_timestamp(min(CreatedAt // 1000) * 1000000) AS first_at,
       make_timestamp(max(CreatedAt // 1000) * 1000000) AS last_at
FROM posts JOIN threads ON posts.Id = threads.id
GROUP BY thread_id
