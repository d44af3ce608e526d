"""A retail data warehouse on Spark: medallion-layer loads, incremental CDC refreshes, audits and reports."""
