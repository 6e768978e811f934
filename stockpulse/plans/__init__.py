"""Named jobs over a folder of raw tables: each takes (spark, data_dir, ...)."""
