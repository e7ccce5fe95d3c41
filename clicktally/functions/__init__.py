"""Column expressions shared by many jobs: splitting text fields and parsing integers."""
