"""Idempotent batch jobs that read from and write to the lake. Each takes a lake and run dates."""
