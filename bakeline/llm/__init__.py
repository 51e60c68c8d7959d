"""Operators that prepare text corpora for language-model training.

Each operator takes a DataFrame and returns a DataFrame; :mod:`bakeline.llm.jobs` applies
them to whole tables. Nothing else in the library depends on this subpackage.
"""
