"""Reading and writing: stored tables, CSV files, saved responses, versioned tables and batch logs."""
