"""Structured Streaming jobs: live dashboard tiles and continuous upload ingest."""
