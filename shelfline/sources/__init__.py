"""Read source tables and write results to any file system that Spark can access."""
