"""Where results go: Parquet folders, upserted tables, the catalog and a JDBC warehouse."""
