"""Whole jobs over stored files: each takes a session and the folder of raw
tables, reads what it needs with declared schemas and returns the result."""
