"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or vectors; queries.py
applies them to whole tables. Nothing outside this package imports it.
"""
