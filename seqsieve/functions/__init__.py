"""Column expressions that use only built-in Spark functions and require no shuffle."""
