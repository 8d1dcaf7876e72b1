"""End-to-end jobs over named tables, each taking (spark, tables folder)."""
