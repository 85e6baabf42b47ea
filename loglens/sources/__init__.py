"""Readers and writers: stored tables, text files, delimited text and
JDBC databases."""
