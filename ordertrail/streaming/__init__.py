"""Structured Streaming jobs that keep rollups and current-state tables up to date."""
