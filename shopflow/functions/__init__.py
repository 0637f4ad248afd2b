"""Column expressions: JSON field access, UTC day/hour/age arithmetic, search text."""
