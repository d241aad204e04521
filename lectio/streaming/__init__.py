"""Structured Streaming forms of the rating, vote-log and assignment jobs.

Requests may arrive in any order of ``seq`` and more than once; each counts once
and none is dropped for lateness: what has been counted or logged is kept in files,
and each micro-batch is compared with it.  Vote summaries and daily counts are added up
per micro-batch, assignments and accepted ratings are appended to a log, and the assigned-talk set is a streaming ``min(seq)`` per (class, talk).  The rating
fold, whose rounding depends on order, is computed from its log in ``seq`` order.
Sinks are written per micro-batch into ``batch=<id>`` folders, overwritten on
replay, so a restarted query never duplicates output.
"""
