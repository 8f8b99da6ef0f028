"""Readers for landed tables, delimited text and downloaded archives."""
