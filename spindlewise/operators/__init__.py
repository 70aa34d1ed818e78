"""Reusable DataFrame operators: ordered sequence steps, as-of labelling,
data-quality checks and table reshaping."""
