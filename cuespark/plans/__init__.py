"""Jobs over a folder of corpus tables.  Each function takes ``(spark, tables_dir, ...)``."""
