"""Test data builders and pure-Python readers that share no code with the library."""
