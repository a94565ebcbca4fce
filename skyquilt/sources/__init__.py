"""Readers and writers for tables, individual files and archives."""
