"""Sources: stored tables, text and JSON files, catalog tables and JDBC."""
