"""Where data comes from: stored tables, the message topic (Kafka or a file replay) and the feed."""
