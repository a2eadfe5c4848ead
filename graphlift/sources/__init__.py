"""Readers and writers: tables, databases, dumps, RDF files and the quad store."""
