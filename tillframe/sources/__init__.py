"""Table schemas, readers and writers. All locations are Hadoop-compatible paths or URIs."""
