"""Readers and writers for input tables, CSV deliveries, databases and the table store."""
