"""Operators for preparing text corpora: language, quality, duplicates, token counts and token files."""
