"""Structured Streaming jobs that keep features, checks and scores up to date as data arrives."""
