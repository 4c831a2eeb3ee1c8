"""Distributed DataFrame operators for large tables with skewed keys."""
