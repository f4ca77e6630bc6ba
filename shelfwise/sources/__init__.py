"""Declared schemas and readers for the raw retail feeds."""

from shelfwise.sources.tables import Feeds, read_table

__all__ = ["Feeds", "read_table"]
