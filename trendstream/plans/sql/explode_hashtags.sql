-- One row per hashtag occurrence with its position.
SELECT Id, CAST(unnest(generate_series(0, len(HashtagEntities) - 1)) AS INTEGER) AS pos,
       unnest(HashtagEntities).Text AS hashtag
FROM posts
