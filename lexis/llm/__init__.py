"""Corpus operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames (quality
scoring, source mixing, vector and text near-duplicates, exact top-k search,
personal-data removal, packing, sharding, coded token files, URL filtering)
and one job function of (spark, data_dir) that applies it to a whole table.
"""
