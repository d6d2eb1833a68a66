"""Data quality checks for date tables and fact feeds, and impact analysis for calendar changes."""
