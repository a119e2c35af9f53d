"""Evaluation of score performance and stability."""
