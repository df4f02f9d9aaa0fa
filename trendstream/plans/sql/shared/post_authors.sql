-- The posts that have an event time and an author.
WITH timed AS (
  SELECT * FROM (
    SELECT Id AS id, "User".Id AS user_id, "User".Location AS loc,
           CASE WHEN CreatedAt >= 0 THEN CreatedAt // 1000 ELSE -((-CreatedAt) // 1000) END AS sec
    FROM posts)
  WHERE user_id IS NOT NULL AND sec BETWEEN -62135596800 AND 253402300799
)
