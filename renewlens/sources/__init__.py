"""Table schemas, readers and job output directories."""
