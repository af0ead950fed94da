"""Streaming jobs over the instrument count feed."""
