"""Millpond: a PySpark data lake with bronze and silver layers for open data feeds."""

__version__ = "0.1.0"
