"""Earshot: artist recommendations from play counts, as Spark batch and streaming jobs."""

__version__ = "0.2.0"
