"""Readers for raw tables and text files, and writers for results."""
