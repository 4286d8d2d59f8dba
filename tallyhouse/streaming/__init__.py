"""Structured Streaming jobs that incrementally update results as order headers and lines arrive."""
