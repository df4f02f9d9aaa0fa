-- Raw records of the status topic.
SELECT key, value, "partition", "offset", "timestamp" FROM topic_records WHERE topic = 'tweets'
