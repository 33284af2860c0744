"""Readers: declared table schemas, files by extension, documents, relational and warehouse tables."""
