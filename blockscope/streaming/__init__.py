"""Incremental jobs over the raw archive as a stream of arriving objects."""
