"""Column expressions for parsing, identifiers and order calculations, using only built-in Spark functions."""
