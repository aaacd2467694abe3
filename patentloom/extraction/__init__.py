"""Parse captured HTML into typed patent records and assign an outcome to every page."""
