"""Business-day arithmetic and allocation of periods and amounts across calendars."""
