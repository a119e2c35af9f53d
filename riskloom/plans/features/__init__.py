"""Construction of the wide feature tables."""
