"""Readers for landed tables, export files and ERP tables."""
