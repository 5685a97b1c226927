"""Reusable DataFrame operators: blocked running totals, filter matching, document members."""
