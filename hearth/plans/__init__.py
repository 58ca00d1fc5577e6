"""The listing pipeline: bronze (raw pages), silver (clean, validated), gold (master and marts),
plus reports over the same tables. Public job functions take ``(spark, tables_dir)`` where
``tables_dir`` holds one Parquet folder or file per table (``<name>.parquet``)."""
