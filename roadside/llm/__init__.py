"""Operators for preparing language-model training data on Spark.

Each module holds one operator: quality scoring, repeated-passage removal, chat
formatting, exact vector search, sequence packing, web-archive derivatives,
benchmark decontamination, sharding, main-text extraction, near-duplicate linking,
document fingerprints, hard negatives and tokenizer alignment. `jobs` applies them to whole tables.
"""
