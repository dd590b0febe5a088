"""Column expressions and the array operations that run inside Spark tasks."""
