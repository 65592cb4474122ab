"""Operators for preparing text corpora: filtering, near copies, mixing, packing, scoring and search."""
