"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and sharding.

The operators take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library imports this package.
"""
