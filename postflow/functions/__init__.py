"""Column functions: text cleaning, splitting and hashing, all built from native Spark expressions."""
