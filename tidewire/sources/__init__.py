"""Readers and writers: raw archives, manifests, lookups, Extended JSON and stored tables."""
