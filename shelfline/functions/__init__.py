"""Column expressions. Each business rule is defined here once and shared by batch and streaming jobs."""
