"""End-to-end batch jobs: read with declared schemas, validate, compute and write."""
