"""Structured Streaming versions of the staging plans and a quarantine route."""
