"""Readers for input tables and files, and atomic writers for results."""
