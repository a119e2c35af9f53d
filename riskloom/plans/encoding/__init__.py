"""Encoding of features as numeric model inputs."""
