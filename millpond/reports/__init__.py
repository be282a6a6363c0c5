"""Data quality reports and analyses over the landed data."""
