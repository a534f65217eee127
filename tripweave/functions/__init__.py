"""Column expressions that use only built-in Spark functions and accept a Column or a column name."""
