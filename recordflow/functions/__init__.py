"""Column expressions: JSON parsing of profiles, ISO-8601 timestamps, text rules, type coercion."""
