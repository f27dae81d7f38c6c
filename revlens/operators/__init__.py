"""Operators: pure DataFrame -> DataFrame functions that build Spark plans."""
