"""Readers and writers for worklists, captures, page folders, database files, the store and its exports."""
