"""Structured Streaming jobs that keep telemetry tables current as lines and reports arrive."""
