"""Readers and catalog registration for the data lake, incoming files and master data."""
