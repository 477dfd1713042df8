"""Streaming jobs: running counts, exactly-once appends and keyed updates as data arrives."""
