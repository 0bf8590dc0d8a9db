"""Column expressions shared by the jobs: symbols, frequencies, times, paths."""
