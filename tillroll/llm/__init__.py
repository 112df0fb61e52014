"""Text corpus preprocessing for language model training.

The operators take DataFrames with the columns listed in their docstrings, usually a bigint
``doc_id`` and a string ``text``:

* ``html_text``: main text extraction from web pages. ``web_archives``: WARC records in ZIP files.
* ``language``, ``quality``, ``toxicity`` and ``licenses``: per-document annotations.
* ``jaccard_join`` and ``repeats``: detection of near-duplicate documents and repeated passages.
* ``decontamination``: detection of documents that contain benchmark items.
* ``packing``: token sequence packing for training.

``queries`` applies each operator to a data directory. No operator requires unique or non-null ids.
Columns added by an operator replace input columns of the same name; all others are preserved.
"""
