"""Column expressions for IRIs, literals, RDF syntax, charsets and SQL text."""
