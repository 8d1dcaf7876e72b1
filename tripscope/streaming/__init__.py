"""Structured Streaming jobs: continuous ingest, cleaning, profiles and answers."""
