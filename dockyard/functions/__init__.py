"""Column functions: time buckets and ranges, numbers, CSV splitting, documents,
the masking policy and email domains.  Each returns a Spark ``Column``."""
