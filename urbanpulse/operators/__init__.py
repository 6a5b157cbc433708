"""Operators over the feeds: dimensions, enrichment rules, constraint checks,
telemetry gap filling, isolation forests and forecasting models."""
