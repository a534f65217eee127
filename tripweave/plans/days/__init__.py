"""Daily activity in the 2010 survey: trip purposes, tours, activity chains and hourly presence."""
