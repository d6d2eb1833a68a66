"""Fact aggregations by calendar period and period-over-period comparisons."""
