"""Business jobs. Each job has a DataFrame-level function and a
``(spark, base_dir)`` entry that reads the logs it needs from ``base_dir``."""
