"""Readers and writers: archives, manifests, CSV folders and versioned tables."""
