"""Structured Streaming jobs with durable progress and exactly-once tables."""
