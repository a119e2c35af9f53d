"""Cross-validated training pipelines, from the raw tables to the score file."""
