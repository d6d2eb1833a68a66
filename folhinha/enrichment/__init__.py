"""Enrich fact rows with calendar attributes while preserving the row count."""
