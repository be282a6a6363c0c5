"""Per-source validation and transformation of landing data into bronze and silver tables."""
