"""Streaming jobs that update tables incrementally as files land.

Each job processes all new files and then stops. Its checkpoint is stored in the output directory,
so a scheduler can restart it at any time, including after a crash. No job uses a watermark, so
late-arriving filings are never dropped.
"""
