"""Column expressions: text folding, money parsing, blank tests and scores."""
