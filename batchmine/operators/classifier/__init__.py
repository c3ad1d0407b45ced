"""Text classifiers and their evaluation.

Documents have the columns ``label`` and ``terms``, an array of strings. Labels and terms are used
as is, including empty strings. Null terms and null arrays are ignored; terms count once per occurrence.
"""
