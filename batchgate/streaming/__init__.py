"""Live versions of the jobs (Structured Streaming)."""
