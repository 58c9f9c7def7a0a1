"""Structured Streaming jobs: continuous refresh of the marts and of per-deal and per-team tables."""
