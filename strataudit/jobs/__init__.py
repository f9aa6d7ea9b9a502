"""Ready-made audit jobs over a warehouse data folder."""
