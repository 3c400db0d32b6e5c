"""Structured Streaming jobs: ingest, current versions, de-duplication,
alerts, running counts, watermarked daily counts and a stream-stream join."""
