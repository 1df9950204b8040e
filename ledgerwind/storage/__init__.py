"""Storage on any Spark-supported file system: CSV directories, per-batch partitions and upsert tables."""
