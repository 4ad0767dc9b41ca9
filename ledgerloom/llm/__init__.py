"""Preparing text corpora for language-model training: fingerprints, near and
exact duplicate removal, decontamination, archives, mixing, classifiers and
token counts. Every operator takes DataFrames and column names; ``jobs`` applies
them to a folder of tables."""
