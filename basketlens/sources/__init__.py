"""Reading the stored tables and parsing uploaded CSV text."""
