"""Serving layer: weekly statistics for regions and areas, and load status."""
