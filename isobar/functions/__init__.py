"""Column expressions: local calendar, units, normal distribution."""
