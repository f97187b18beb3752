"""End-to-end jobs: read the tables under a base folder, run operators, publish results."""
