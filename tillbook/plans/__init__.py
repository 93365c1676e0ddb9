"""Idempotent batch jobs that read from and write to storage locations."""
