"""Structured Streaming: landing files, file-stream ingestion and stateful repricing."""
