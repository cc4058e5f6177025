"""Readers and writers for source files, raw staging, requests, catalog tables, folders and databases."""
