"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame`` over a directory of tables."""
