"""Bounded samples to fit models on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame


def bounded_sample(rows: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """At most ``most`` random rows; all of them if there are no more."""
    n = rows.count()
    return rows if n <= most else rows.sample(0.95 * most / n, seed).limit(most)


def sample_of_each(rows: DataFrame, column: str, most: int, seed: int = 0) -> pd.DataFrame:
    """At most ``most`` random rows, drawn as evenly from the values of the text ``column`` as
    their rows allow, or one of each value if there are more values than that."""
    counts = sorted((n, value) for value, n in rows.groupBy(column).count().collect())
    shares, fractions, left = {}, {}, most
    for k, (n, value) in enumerate(counts):
        shares[value] = share = min(n, max(1, left // (len(counts) - k)))
        left -= share
        # enough to draw the share in spite of chance; the surplus is dropped
        fractions[value] = min(1.0, (share + 4 * share**0.5 + 8) / n)
    drawn = rows.sampleBy(column, fractions, seed).toPandas().sample(frac=1, random_state=seed)
    return drawn[drawn.groupby(column).cumcount() < drawn[column].map(shares)].reset_index(drop=True)
