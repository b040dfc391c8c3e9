"""Incremental jobs: fetch rows and annotation files arriving over time.

Each job reads a streaming DataFrame, keeps its progress and state in a
checkpoint folder, and writes its output per micro-batch under an ``epoch=N``
folder, overwriting that folder when a batch is retried.  A restart from the
same checkpoint therefore resumes where it stopped without counting anything
twice.  Readers build the current view from the written epochs.
"""
