"""Column expressions shared by the jobs: text, binary, time and sky helpers."""
