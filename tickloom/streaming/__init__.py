"""The daily load driven by archives landing in a folder, as a Structured Streaming query."""

from tickloom.streaming.archive_stream import archive_stream_load, load_archive_batch

__all__ = ["archive_stream_load", "load_archive_batch"]
