"""Structured Streaming jobs and the partition-level upsert they share with batch loads."""
