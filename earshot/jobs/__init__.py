"""End-to-end batch jobs that read their inputs, write to the given paths and are safe to rerun."""
