"""Structured Streaming jobs: parsing, scoring, counting, de-duplicating and upserting as data arrives."""
