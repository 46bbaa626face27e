"""Structured Streaming jobs: incremental fact upserts and the source revision monitor."""
