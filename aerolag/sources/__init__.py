"""Readers for the flight tables and the raw landing files."""

from aerolag.sources.tables import read_table

__all__ = ["read_table"]
