"""Operators for preparing training data for language models.

Each module holds one operator with its own interface and the job that applies it to a whole table:
near-duplicate links, embedding links, source mixing, repeated-passage removal, tokenization, quality
labelling, web archives, compressed token files, sharding and language identification.
"""
