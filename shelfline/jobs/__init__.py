"""Jobs that write tables. Each job is idempotent: a rerun overwrites only its own partitions."""
