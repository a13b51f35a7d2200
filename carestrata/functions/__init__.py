"""Column expressions and small per-row helpers. Nothing here triggers a Spark job."""
