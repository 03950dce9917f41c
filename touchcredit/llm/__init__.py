"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or
conversations; ``queries`` applies them to whole tables.  Nothing else in the
library imports this subpackage.
"""
