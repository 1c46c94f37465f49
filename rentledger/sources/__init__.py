"""Data sources and sinks: table definitions, file directories, the catalog and a database."""
