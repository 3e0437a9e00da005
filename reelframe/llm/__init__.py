"""Preparing text corpora for language-model training: quality rules,
near-duplicate detection, benchmark decontamination, source mixing, sharding,
repeated-passage removal, toxicity and licence classifiers, token rollups,
preference formatting, audits of filter orders, sequence packing and infilling
texts.

Input tables are Parquet datasets in one folder (``documents``, ``labels``,
``benchmark``). Every operator takes a DataFrame and returns one; every
``run_*`` job reads its tables from a folder.
"""
