"""Column expressions shared by every job: JSON values, numbers, timestamps and geometry."""
