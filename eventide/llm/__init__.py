"""Operators that prepare text corpora: filters, duplicates, tokens and mixtures."""
