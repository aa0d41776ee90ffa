"""Column expressions and Arrow conversions. Nothing here triggers a Spark job."""
