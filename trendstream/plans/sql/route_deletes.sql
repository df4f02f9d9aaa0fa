-- Statuses and deletion notices tagged with their topic.
SELECT 'tweets' AS topic, Id AS status_id FROM posts
UNION ALL
SELECT 'tweets-delete' AS topic, StatusId AS status_id FROM deletion_notices
