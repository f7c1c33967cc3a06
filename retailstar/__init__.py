"""Retail sales analytics on Spark: ERP ingest, quality rules, star schema, reports and propensity."""
