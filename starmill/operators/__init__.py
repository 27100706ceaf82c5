"""Reusable, domain-agnostic DataFrame operators. Keys and columns are passed as arguments."""
