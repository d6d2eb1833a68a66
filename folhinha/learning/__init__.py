"""Models that use the calendar to explain, predict and segment activity."""
