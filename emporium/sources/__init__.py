"""Reading raw files and lookups, and storing tables by layer."""
