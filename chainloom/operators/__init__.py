"""Skew-resistant relational operators for tables with hot keys."""
