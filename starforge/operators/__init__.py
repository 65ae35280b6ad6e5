"""Relational operators: projections, joins, loads, sinks and checks."""
