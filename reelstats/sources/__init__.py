"""Readers and writers: raw tables, CSV, JDBC databases, document stores, exports."""
