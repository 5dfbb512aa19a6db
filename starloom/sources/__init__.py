"""Readers and writers: CSV files, workbooks, JDBC extracts and the warehouse folder."""
