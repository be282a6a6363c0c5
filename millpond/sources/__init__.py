"""Readers for the landing zone: JSON responses, workbooks, CSV files and GeoPackages."""
