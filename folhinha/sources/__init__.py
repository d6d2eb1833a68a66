"""Utilities for reading input tables and saving, exporting and registering results."""
