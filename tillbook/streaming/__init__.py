"""Structured Streaming jobs. Each resumes from its checkpoint directory on restart."""
