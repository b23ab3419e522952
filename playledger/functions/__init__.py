"""Column expressions built only from Spark built-in functions, so Catalyst can optimize them."""
