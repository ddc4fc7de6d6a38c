"""Structured Streaming pipelines that keep the tables current."""
