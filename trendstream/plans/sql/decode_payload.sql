-- Status payloads as text.
SELECT decode(value) AS value FROM topic_records WHERE topic = 'tweets'
