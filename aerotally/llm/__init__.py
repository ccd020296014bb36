"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (an integer id and a text) and
returns a DataFrame; :mod:`aerotally.llm.queries` applies each of them, with
production parameters, to a folder of tables.
"""
