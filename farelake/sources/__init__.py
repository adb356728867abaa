"""Readers and writers: project tables, the bronze landing zone, stored layers and JDBC."""
