"""Readers that convert tables, RDF files and feeds into graphs."""
