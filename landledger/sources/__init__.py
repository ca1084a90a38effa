"""I/O for source tables, file trees, workbooks, the warehouse and SQL databases."""
