"""padron: building and validating a national address dataset with Spark DataFrame jobs."""
