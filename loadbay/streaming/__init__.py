"""Streaming jobs: loads driven by newly arrived files, and a running fold of audit events."""
