"""Data sources: exported tables, relational databases, web services and landed files."""
