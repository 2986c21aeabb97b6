"""Jobs over a data folder: read tables, run operators, write results."""
