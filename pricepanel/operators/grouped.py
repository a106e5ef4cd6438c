"""Per-group pandas functions run by ``applyInPandas``.

This module imports only numpy and pandas and registers itself to be pickled
by value, so its functions run on Python workers that do not have the
package installed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kmeans_1d(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three-centre k-means on a line: centres start at min, lower median and max.

    Points go to the nearest centre, ties to the lower one; an empty centre
    keeps its value; iteration stops when assignments stop changing.
    Returns ``(assignment, centres)``.
    """
    s = np.sort(values)
    centres = np.array([s[0], s[(len(s) - 1) // 2], s[-1]], dtype="float64")
    assign = None
    while True:
        dist = np.abs(values[:, None] - centres[None, :])
        order = np.argsort(centres, kind="stable")
        # nearest centre; among equal distances the lower-valued centre wins
        best = order[np.argmin(dist[:, order], axis=1)]
        if assign is not None and np.array_equal(best, assign):
            return assign, centres
        assign = best
        for k in range(3):
            members = values[assign == k]
            if len(members):
                centres[k] = members.mean()


def price_tiers_of_group(pdf: pd.DataFrame) -> pd.DataFrame:
    cols = ["product_name", "year", "country_code", "avg_price", "tier", "centre"]
    pdf = pdf.dropna(subset=["avg_price"])
    if len(pdf) < 3:
        return pd.DataFrame(columns=cols)
    values = pdf["avg_price"].to_numpy(dtype="float64")
    assign, centres = kmeans_1d(values)
    rank = np.empty(3, dtype="int64")
    rank[np.argsort(centres, kind="stable")] = np.arange(1, 4)
    return pd.DataFrame(
        {
            "product_name": pdf["product_name"].to_numpy(),
            "year": pdf["year"].to_numpy(),
            "country_code": pdf["country_code"].to_numpy(),
            "avg_price": values,
            "tier": rank[assign],
            "centre": centres[assign],
        }
    )[cols]


def average_linkage(codes: list[str], corr: dict[tuple[str, str], float], threshold: float) -> list[int]:
    """Agglomerative clustering: merge the two clusters with the highest mean correlation while it exceeds ``threshold``."""
    clusters = [[c] for c in codes]

    def link(a: list[str], b: list[str]) -> float:
        vals = [corr.get((min(x, y), max(x, y))) for x in a for y in b]
        vals = [v for v in vals if v is not None]
        return float(np.mean(vals)) if vals else -np.inf

    while len(clusters) > 1:
        best, pair = -np.inf, None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                v = link(clusters[i], clusters[j])
                if v > best:
                    best, pair = v, (i, j)
        if pair is None or best < threshold:
            break
        i, j = pair
        clusters[i] = sorted(clusters[i] + clusters[j])
        del clusters[j]
    clusters.sort(key=lambda c: c[0])
    label = {c: k + 1 for k, members in enumerate(clusters) for c in members}
    return [label[c] for c in codes]


def average_linkage_clusters(threshold: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        product = pdf["product_name"].iloc[0]
        codes = sorted(set(pdf["country_a"]) | set(pdf["country_b"]))
        corr = {(a, b): (None if pd.isna(r) else float(r)) for a, b, r in zip(pdf["country_a"], pdf["country_b"], pdf["correlation"])}
        labels = average_linkage(codes, corr, threshold)
        rows = []
        for c, k in zip(codes, labels):
            members = [x for x, kk in zip(codes, labels) if kk == k and x != c]
            vals = [corr.get((min(c, m), max(c, m))) for m in members]
            vals = [v for v in vals if v is not None]
            rows.append((product, c, k, labels.count(k), float(np.mean(vals)) if vals else None))
        return pd.DataFrame(rows, columns=["product_name", "country_code", "cluster", "cluster_size", "mean_correlation"])

    return fit
