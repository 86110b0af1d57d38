"""Reports and jobs over the table set."""
