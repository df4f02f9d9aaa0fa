"""Structured Streaming: windowed counts with watermarks, result-table sinks and the processor."""
