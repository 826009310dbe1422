"""Jobs and reports over a folder of sales tables, each a function of (spark, tables_dir)."""
