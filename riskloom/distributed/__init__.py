"""Utilities that keep work evenly distributed across the cluster regardless of data skew."""
