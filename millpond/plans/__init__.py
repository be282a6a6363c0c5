"""Runnable jobs that tie sources, datasets and storage together."""
