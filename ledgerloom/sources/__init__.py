"""Readers for catalog tables, landed files and their lines."""
