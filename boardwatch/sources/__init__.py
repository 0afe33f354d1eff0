"""Readers and writers: input tables, captured pages, ledgers, databases and output tables."""
