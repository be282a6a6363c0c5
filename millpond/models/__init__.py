"""Regression models that cross-check the landed data and estimate missing values."""
