"""Readers for the telemetry inputs, each with its schema declared, never inferred."""

from boxlens.sources.tables import (
    read_device_mix,
    read_log,
    read_log_lines,
    read_log_text,
    read_reports,
    read_value_mix,
    stream_log_lines,
    stream_reports,
)

__all__ = [
    "read_device_mix",
    "read_log",
    "read_log_lines",
    "read_log_text",
    "read_reports",
    "read_value_mix",
    "stream_log_lines",
    "stream_reports",
]
