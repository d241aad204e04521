"""The three one-decimal rounding rules against exact arithmetic."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from lectio.functions.rounding import (TenthsGrid, round_binary_half_even, round_binary_half_up,
                                       round_shortest_half_up)


def _values():
    rnd = random.Random(7)
    xs = [rnd.uniform(0, 10) for _ in range(3000)]
    xs += [k / 20 for k in range(0, 201)] + [k / 100 for k in range(0, 1001)]
    xs += [math.nextafter(x, d) for x in [k / 20 for k in range(201)] for d in (-1.0, 11.0)]
    xs += [7.25, 1.15, 8.35, 2.25, 0.05, (8.0 * 3 + 5) / 4]
    return [x for x in xs if 0 <= x <= 10]


def test_grid_thresholds_match_python_round():
    grid = TenthsGrid(0, 100)
    xs = np.array(_values())
    idx = np.searchsorted(np.array(grid.thresholds), xs, side="right")
    assert all(grid.values[i] == round(float(x), 1) for i, x in zip(idx, xs))


def test_spark_rules(spark):
    xs = _values()
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", round_binary_half_even(F.col("x")).alias("even"),
                    round_binary_half_up(F.col("x")).alias("up"),
                    round_shortest_half_up(F.col("x")).alias("short")).collect()
    for r in got:
        assert r.even == round(r.x, 1)
        exact_up = float(Decimal(r.x).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        assert r.up == exact_up, r.x
        short_up = float(Decimal(repr(r.x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        assert r.short == short_up, r.x


def test_known_disagreements(spark):
    row = spark.createDataFrame([(7.25, 1.15)], "a double, b double").select(
        F.round("a", 1), round_binary_half_even(F.col("a")), round_binary_half_up(F.col("a")),
        F.round("b", 1), round_binary_half_even(F.col("b")), round_binary_half_up(F.col("b"))).first()
    assert tuple(row) == (7.3, 7.2, 7.3, 1.2, 1.1, 1.1)
