"""Complete jobs over the stored tables; every job is a function of (spark, tables_dir)."""
