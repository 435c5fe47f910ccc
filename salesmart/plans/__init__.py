"""Staging, mart, report, reconciliation and data-quality plans."""
