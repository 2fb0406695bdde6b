"""Jobs: compositions of operators that read a folder of extracts and return a table."""
