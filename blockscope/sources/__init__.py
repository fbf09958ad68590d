"""Readers and writers: raw lines, object listings, manifests and the lake."""
