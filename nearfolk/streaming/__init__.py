"""Structured Streaming jobs that keep the recommender's tables current."""
