"""Reading and writing the table set and its text layouts."""
