"""Entrances and exits: key lists, fetched XML, caret files and the Parquet span store."""
