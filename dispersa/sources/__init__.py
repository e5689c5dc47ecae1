"""Readers, validators and incremental loaders for record and point lines."""
