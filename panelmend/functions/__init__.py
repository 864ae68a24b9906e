"""Column expressions: scalar functions, aggregates and strict text parsing."""
