"""Readers and writers: stop-table layouts, CSV text, JDBC and folders."""
