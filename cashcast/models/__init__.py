"""Regression forests on MLlib: fitting, scoring, errors and persistence."""
