"""Source readers and table storage for any Spark-supported file system."""
