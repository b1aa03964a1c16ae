"""Column expressions shared by the jobs, and functions registered for SQL."""
