"""Column expressions shared across plans, using only built-in Spark functions."""
