"""Structured Streaming jobs: the blacklist, running totals, line landing, batch counts, previews and word counts."""
