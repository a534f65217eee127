"""Reading delivered files and raw tables, and storing results."""
