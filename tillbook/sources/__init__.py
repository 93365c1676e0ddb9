"""Data sources and storage: the landing area, the archive and the tables."""
