"""Jobs: one function per job, taking (spark, tables_dir) and returning a DataFrame."""
