"""Sources: the warehouse catalog, layer table reads and catalog statistics."""
