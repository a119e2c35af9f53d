"""Input preparation, training, persistence, inspection and stacking of cross-validated MLlib models."""
