"""Structured Streaming jobs over order-status sightings."""
