"""Column expressions shared by all jobs; all are built-in Spark functions."""
