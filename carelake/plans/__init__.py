"""Jobs: read inputs, run operators, write tables, report outcomes."""
