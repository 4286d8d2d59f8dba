"""Batch write jobs: full refresh, exports, loads and incremental maintenance."""
