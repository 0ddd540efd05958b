"""Reading and writing tables, text, JDBC and versioned snapshots."""
