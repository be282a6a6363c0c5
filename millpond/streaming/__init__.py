"""Incremental jobs that process the data that has landed since their last run."""
