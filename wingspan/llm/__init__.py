"""Training-data operators: formatting, deduplication, filtering, scoring, archiving and packing of text.

Every operator takes DataFrames and returns DataFrames; the functions in
``jobs`` bind them to the tables ``documents``, ``pages``, ``benchmark``,
``labels`` and ``conversations``.
"""
