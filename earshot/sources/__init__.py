"""Readers and writers for line formats, tables and the recommender's persisted state."""
