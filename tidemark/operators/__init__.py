"""Relational operators built from Spark DataFrame plans."""
