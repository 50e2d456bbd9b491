"""Cleaning jobs and analytical queries."""
