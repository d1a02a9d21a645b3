"""Operators for preparing language-model training data at scale.

Each module holds one operator on documents, embeddings or archived pages:
language identification, line and near-duplicate removal, benchmark
decontamination, tokenizing, token storage, secret scanning and archive audits.
``queries`` applies them to a folder of tables.
"""
