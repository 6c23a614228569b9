"""Operators that prepare text corpora and embeddings for training language
models: near-duplicate search, language identification, language-model
scoring, decontamination, quality and toxicity models, secret scans, token
counts and source mixing.

Each module holds one operator as a DataFrame-in, DataFrame-out function;
``queries`` applies them to a folder of tables.
"""
