"""Analyses of results, procedures and codes in the gold tables."""
