"""Operators that prepare text corpora for language-model training.

Each module holds one operator over any DataFrame that has an id and a text (or
vector) column; ``jobs`` applies them to a folder of tables.
"""
