"""Column expressions for URIs, headers, RDF text, JSON and named fields. All of them run in the JVM."""
