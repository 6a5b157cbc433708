"""Structured Streaming jobs: validated, de-duplicated ingest of telemetry and
traffic, an incrementally maintained sensor dashboard, and live anomaly
scoring."""
