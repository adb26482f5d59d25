"""Operators that turn a document corpus into training data for language models.

Each module holds one operator and the job that applies it to a folder of
tables. The jobs read ``documents`` (doc_id, text, lang, source, n_chars),
``labels``, ``conversations`` and ``embeddings``; the operators take any
DataFrame with the columns they name.
"""
