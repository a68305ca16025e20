"""Polynomial terms of columns, and their least-squares fit."""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import comb, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exponents(columns: int, degree: int) -> list[tuple[int, ...]]:
    """The exponents of all terms up to ``degree``, those without the last column first."""
    return sorted((e for e in product(range(degree + 1), repeat=columns) if sum(e) <= degree), key=lambda e: e[::-1])


def term_name(columns: list[str], e: tuple[int, ...]) -> str:
    return "*".join(c if n == 1 else f"{c}^{n}" for c, n in zip(columns, e) if n) or "intercept"


def polynomial_terms(columns: list[str | Column], degree: int) -> list[Column]:
    """The terms' values, in the order of :func:`exponents`."""
    def power(c, n):
        return reduce(lambda a, b: a * b, [F.col(c) if isinstance(c, str) else c] * n)

    return [reduce(lambda a, b: a * b, [power(c, n) for c, n in zip(columns, e) if n], F.lit(1.0)) for e in exponents(len(columns), degree)]


def polynomial_fit(rows: DataFrame, columns: list[str], label: str, degree: int = 2) -> dict[str, float | None]:
    """Least squares of ``label`` on all terms: each term's coefficient, then ``n``, ``r2`` and ``rmse``.

    All values must be numbers. The columns are centred and scaled before terms
    are formed, as raw ones differ by many orders of magnitude; the coefficients
    are turned back into the columns' own units. Two aggregations read the rows.
    Where terms depend on each other, the shortest solution in scaled units is
    taken. Without rows all values but ``n`` are null.
    """
    names = [term_name(columns, e) for e in exponents(len(columns), degree)]
    moments = rows.agg(F.count("*").alias("n"), *[f(c).alias(f"{k}_{c}") for c in (*columns, label) for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    n = moments["n"]
    if not n:
        return dict.fromkeys([*names, "r2", "rmse"]) | {"n": 0.0}
    mean = {c: moments[f"m_{c}"] for c in (*columns, label)}
    scale = {c: moments[f"s_{c}"] or 1.0 for c in mean}
    z = {c: (F.col(c) - mean[c]) / scale[c] for c in mean}
    terms = [*polynomial_terms([z[c] for c in columns], degree), z[label]]
    places = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    products = rows.agg(*[F.avg(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in places]).first()
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), v in zip(places, products):
        gram[i, j] = gram[j, i] = v
    x, xy, yy = gram[:-1, :-1], gram[:-1, -1], gram[-1, -1]
    b = np.linalg.lstsq(x, xy, rcond=1e-12)[0]
    error = max(0.0, yy - 2 * b @ xy + b @ x @ b)
    own = dict.fromkeys(names, 0.0)
    for weight, e in zip(b * scale[label], exponents(len(columns), degree)):
        # ((c - mean) / scale)^n, multiplied out over all columns
        for powers in product(*[range(k + 1) for k in e]):
            own[term_name(columns, powers)] += weight * float(np.prod([
                comb(k, p) * (-mean[c]) ** (k - p) / scale[c] ** k for c, k, p in zip(columns, e, powers)]))
    own["intercept"] += mean[label]
    return {k: float(v) for k, v in own.items()} | {
        "n": float(n), "r2": float(1 - error / yy) if moments[f"s_{label}"] else None, "rmse": float(scale[label] * sqrt(error))}
