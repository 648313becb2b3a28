"""Operators that prepare training text: clean, deduplicate, mix, measure and pack documents."""
