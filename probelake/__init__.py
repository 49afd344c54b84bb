"""Spark jobs for archives of network-measurement reports stored as JSON Lines objects."""
