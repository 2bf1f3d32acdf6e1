"""Preparation of training text on Spark: language, quality and toxicity
scores, near-duplicate and repeated-passage removal, tokenization, sharding
and packing.  Nothing outside this package imports it."""
