"""Column expressions and column name utilities. Nothing in this package triggers a Spark job."""
