"""Structured Streaming jobs: landed reports, mail, canonical CSV and staged rows."""
