"""Per-case aggregation of applications, persons, tax records, contracts and payments."""
