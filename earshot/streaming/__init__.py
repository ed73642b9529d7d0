"""Structured Streaming jobs. Each resumes from its checkpoint and skips replayed batches."""
