"""Incremental jobs: Structured Streaming over landed tables with checkpointed progress."""
