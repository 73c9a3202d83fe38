"""Reading stored tables, parsing landed delimited text, relational-database I/O."""
