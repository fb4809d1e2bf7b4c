"""Scalar rules, each mapping a Column to a Column with built-in functions only."""
