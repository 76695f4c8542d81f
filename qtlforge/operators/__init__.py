"""Reusable DataFrame operators: distributed numbering, binned range joins,
tissue ranking and exact or approximate statistics."""
