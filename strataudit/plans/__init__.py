"""Audit plans over many table pairs and the report sink."""
