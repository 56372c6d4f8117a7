"""Preparing text corpora for training language models.

Quality rules, url filters, WARC archives, near-duplicate groups, a quality
classifier, exact nearest vectors, source mixing, secret scans, sequence
packing and language identification.  ``jobs`` runs each over a folder of
tables; the operators take and return DataFrames.
"""
