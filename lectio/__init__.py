"""lectio: a Spark-native engine for school catalogs of recorded talks.

It builds nested talk documents from raw exports, classifies talks into school
subjects, ranks "watch next" recommendations, answers searches, and maintains
ratings and classroom assignments from tables or event streams.  Every operator
is a plain ``DataFrame -> DataFrame`` function; the ``plans`` package wires them
into named end-to-end queries over a folder of input tables.
"""

__all__ = ["schemas", "session"]
