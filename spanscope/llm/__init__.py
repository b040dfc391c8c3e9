"""Preparing text corpora for language models.

Every operator takes a DataFrame with an id and a text column and returns a
DataFrame.  It reads only the columns it names, so other columns, whatever they are
called, neither disturb it nor reach its result.
"""
