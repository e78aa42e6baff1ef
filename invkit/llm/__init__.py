"""Preparing text corpora for language-model training: filters, near-duplicates, archives, tokens and packing.

Each module holds one operator with a general interface over DataFrames.
``jobs`` has ready-to-run functions over a folder of tables.
"""
