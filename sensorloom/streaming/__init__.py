"""Structured Streaming flows. Each records its progress in a checkpoint and resumes from it."""
