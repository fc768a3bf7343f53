"""Table readers with explicit schemas, line feeds and growing-file sources."""
