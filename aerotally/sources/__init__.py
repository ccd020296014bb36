"""Where data comes from and where results go: parquet tables, delivered
CSV feeds, and the catalog (views, tables, namespaces)."""
