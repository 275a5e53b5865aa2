"""Structured Streaming jobs that keep the clean, scored and monitoring tables current."""
