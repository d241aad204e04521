"""The three rounding rules of the application, to one decimal.

* ``round_shortest_half_up``: halves away from zero, judged on the shortest
  decimal form of the double (Spark's ``round``); used by seeded ratings.
* ``round_binary_half_even``: rounds the exact binary value, exact halves to
  even (Python's ``round(x, 1)``); used by the rating endpoint's running mean.
* ``round_binary_half_up``: rounds the exact binary value, exact halves up
  (JavaScript's ``toFixed(1)``); used by vote-log means.

The two binary-exact rules differ from decimal rounding only on doubles that
sit just off a printed half, e.g. 8.35 is stored below 8.35 and goes to 8.3.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_shortest_half_up(col: Column) -> Column:
    return F.round(col, 1)


def round_binary_half_even(col: Column) -> Column:
    """``format_number`` rounds the exact binary value half-even; drop its grouping commas."""
    return F.regexp_replace(F.format_number(col, 1), ",", "").cast("double")


def round_binary_half_up(col: Column) -> Column:
    """Exact halves of one decimal are multiples of 0.25 and print exactly, so
    decimal half-up handles them; every other value has no tie and rounds to
    nearest, which the half-even rule computes on the binary value."""
    quarter = col * 4
    return F.when(quarter == F.floor(quarter), F.round(col, 1)).otherwise(round_binary_half_even(col))


# --- Exact helpers for pandas steps ------------------------------------------------

def python_round1(x: float) -> float:
    """Python's own ``round(x, 1)`` on a Python float (never a NumPy scalar)."""
    return round(float(x), 1)


class TenthsGrid:
    """The doubles lo/10, ..., hi/10 and exact thresholds for half-even rounding.

    ``thresholds[k]`` is the least double that Python's ``round(x, 1)`` sends to
    ``values[k + 1]``; so the grid position of ``round(x, 1)`` for any x within
    the grid is the number of thresholds at most x (a ``searchsorted``), and a
    vector of values rounds exactly like Python without per-element calls.
    """

    def __init__(self, lo_tenths: int = 10, hi_tenths: int = 100):
        self.lo = lo_tenths
        self.values = [float(Fraction(k, 10)) for k in range(lo_tenths, hi_tenths + 1)]
        thresholds = []
        for k in range(lo_tenths, hi_tenths):
            mid = float(Fraction(2 * k + 1, 20))
            below = math.nextafter(mid, -math.inf)
            above = math.nextafter(mid, math.inf)
            upper = self.values[k - lo_tenths + 1]
            lower = self.values[k - lo_tenths]
            candidates = [c for c in (below, mid, above) if round(c, 1) == upper]
            first_up = min(candidates)
            assert round(math.nextafter(first_up, -math.inf), 1) == lower
            thresholds.append(first_up)
        self.thresholds = thresholds

    def index_of_value(self, value: float) -> int | None:
        """Grid position of a value already on the grid, else None."""
        k = round(value * 10) - self.lo
        if 0 <= k < len(self.values) and self.values[k] == value:
            return k
        return None
