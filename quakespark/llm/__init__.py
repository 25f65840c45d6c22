"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (`doc_id`, `text`); `jobs` applies them to
the `documents` table of an input folder. Operators read only the id and the text, so further columns
may have any name. A null text counts as an empty one, except where an operator says otherwise.
"""
