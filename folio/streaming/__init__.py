"""Structured Streaming jobs: continuous ingestion of book files and of the line feed."""
