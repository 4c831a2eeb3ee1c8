"""I/O for reading the shop's source tables and persisting tables and models."""
