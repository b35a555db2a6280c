"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, n_chars).  Rows are tokenised and scored in Arrow batches with NumPy;
Spark partitions the work, shuffles the exchanged keys and keeps the results.
"""
