"""Column expressions: calendar fields, lenient parsing and tokenising."""

from aislewise.functions import calendar, parse, text

__all__ = ["calendar", "parse", "text"]
