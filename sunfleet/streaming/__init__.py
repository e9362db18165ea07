"""Structured Streaming jobs over the live feeds.

Each job tracks its progress in ``checkpoint`` under its output directory and writes idempotently, so it can be
stopped and restarted at any time without losing or duplicating rows.
"""
