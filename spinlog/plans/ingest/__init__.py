"""Transform crawler output into dimensions and change logs, and write them to files and the database."""
