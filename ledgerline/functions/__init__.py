"""Column expressions shared by the jobs: money, casts, keys and text."""
