"""Readers for the catalog's tables and for raw documents."""
