"""Operators for preparing large text corpora for language-model training.

Each module holds one operator: sharding, token counting, vector search, sequence packing, page
extraction, byte-pair encoding, quality classification, near-duplicate detection, conversation
building and corpus quality rules.  ``queries`` applies each of them to a folder of tables.
"""
