"""Operators that turn raw web text into language-model training data.

Each module holds one operator with a general interface and the job that applies it to
the `documents`, `pages` or `embeddings` table of a folder. Nothing else in the library
imports this package.
"""
