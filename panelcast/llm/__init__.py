"""Operators for preparing text corpora: cleaning, deduplication, safety scans,
classification, archives and tokenisation, each a function over DataFrames."""
