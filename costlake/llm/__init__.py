"""Operators for preparing language-model training data: quality, duplicates, secrets, mixing,
packing, token files and vector search. Nothing else in the library depends on them."""
