"""Readers and writers for table directories, published files, relational databases and the catalog."""
