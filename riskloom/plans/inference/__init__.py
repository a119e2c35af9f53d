"""Inference on new data with saved models."""
