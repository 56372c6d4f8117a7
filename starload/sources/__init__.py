"""Reading and writing: source extraction, CSV files and the versioned table store."""
