"""Column expressions shared by the jobs: text, numbers, times and JSON."""
