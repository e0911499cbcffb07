"""Cleaning rules that convert the five raw exports into typed tables."""
