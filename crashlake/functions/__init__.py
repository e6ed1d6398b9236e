"""Column expressions that use only built-in Spark functions and give the same result in any SQL mode."""
