"""Readers and writers: exported files, stages and warehouse tables."""
