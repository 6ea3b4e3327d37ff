"""Readers and writers for CSV extracts, delivered files, the corpus file, warehouse tables and relational databases."""
