"""Date dimensions on Spark: build and publish calendars, and enrich fact tables of any size."""

from folhinha.functions.attributes import DayAttributes
from folhinha.operators.calendar import Calendar, attach_calendar, build_calendar
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.sources.saved_table import SavedTable
from folhinha.spec import (
    CalendarSpec,
    Conventions,
    DayNames,
    FixedHoliday,
    MovableHoliday,
)

__all__ = [
    "Calendar",
    "CalendarSpec",
    "Conventions",
    "DayAttributes",
    "DayNames",
    "FixedHoliday",
    "MovableHoliday",
    "SavedTable",
    "UnitCalendars",
    "attach_calendar",
    "build_calendar",
]
