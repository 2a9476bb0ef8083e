"""Structured Streaming jobs that keep lake tables current as dump files arrive."""
