"""Exporting, blending and adjusting score files."""
