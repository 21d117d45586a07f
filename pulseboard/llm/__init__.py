"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operation over a table of documents (or vectors); each
takes and returns DataFrames.  ``queries`` applies them to whole tables with
production settings.
"""
