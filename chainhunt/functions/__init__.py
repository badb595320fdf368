"""Column-level rules: native Spark expressions shared by batch and streaming jobs."""
