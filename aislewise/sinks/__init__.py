"""Sinks: files, catalog tables, JDBC and the alert outbox."""
