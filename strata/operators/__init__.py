"""Relational operators over the settings tables; each returns a DataFrame."""
