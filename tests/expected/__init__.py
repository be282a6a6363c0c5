"""Pure-Python reference implementations that compute each job's expected output row by row.

Each function is named after a job, takes the landing tables as lists of dicts and yields the expected rows.
"""
