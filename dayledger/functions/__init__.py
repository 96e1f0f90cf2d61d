"""Column -> Column building blocks; all run as built-in Spark expressions."""
