"""Table schemas, readers, filtered scans and snapshot publishing."""
