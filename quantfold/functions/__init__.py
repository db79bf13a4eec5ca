"""Column expressions shared by the jobs: labels, calendar parts, numbers, bands."""
