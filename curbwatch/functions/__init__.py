"""Column expressions composed from Spark built-in functions. Arguments are column names or SQL expressions."""
