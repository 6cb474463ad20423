"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator over DataFrames with parameters for its columns;
``queries`` applies them to the tables of a dataset folder.
"""
