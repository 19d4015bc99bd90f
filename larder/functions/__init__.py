"""Column expressions shared by the reports: distances, text keys, times, event fields."""
