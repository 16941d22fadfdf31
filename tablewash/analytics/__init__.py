"""Catalog reports covering data quality, cast and crew, films and user ratings."""
