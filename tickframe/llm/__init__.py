"""Prepare text corpora for training language models: filter, deduplicate, mix and pack.

Each operator's docstring lists its required input columns. Any other columns, regardless of name,
are ignored by reports and passed through unchanged by filters. Nothing else in the library depends
on this package.
"""
