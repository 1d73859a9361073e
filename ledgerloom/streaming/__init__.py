"""Structured Streaming jobs. All jobs process late-arriving data and resume after a restart."""
