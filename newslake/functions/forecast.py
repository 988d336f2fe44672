"""Forecasts of one series of weekly counts.

The functions are pickled by value, so executors need no copy of this package.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

YEAR = 52  # weeks


def forecasts(counts: np.ndarray, weeks: int) -> dict[str, np.ndarray]:
    """Forecasts of the next ``weeks`` weekly counts by each method that the history is long enough for."""
    out = {"recent": np.full(weeks, counts[-weeks:].sum() / weeks)}
    last = counts[-YEAR:]
    if len(counts) >= 2 * weeks:
        out["year"] = np.full(weeks, last.mean())
        out["middle"] = np.full(weeks, np.median(last))  # nearest to most weeks where counts are small
        at = np.arange(len(last))
        slope, level = np.polyfit(at, last, 1)
        out["trend"] = np.maximum(level + slope * (len(last) + np.arange(weeks)), 0)
    if len(counts) >= YEAR + weeks + 1:
        # The same weeks of earlier years, set against the weeks that came before them.
        then, before = [], []
        for end in range(len(counts) - YEAR, weeks, -YEAR):
            around = np.convolve(counts[end - 1:end + weeks + 1], np.ones(3) / 3, "valid")
            then.append(around[:weeks])
            before.append(counts[end - weeks:end].mean())
        if sum(before) > 0:
            out["season"] = out["recent"] * np.sum(then, axis=0) / sum(before)
    return out


def blended_forecast(counts: np.ndarray, weeks: int, trials: int = 13) -> np.ndarray:
    """Mean of the methods' forecasts, weighted by how well each did before.

    Each method is tried on the latest ``trials`` spans of ``weeks`` weeks, which
    cover all seasons, and weighs the fourth power of its inverse error. One that
    could not have made all of these forecasts has no weight.
    """
    errors: dict[str, list[float]] = {}
    ends = [len(counts) - weeks * i for i in range(1, trials + 1) if len(counts) - weeks * i >= weeks]
    for end in ends:
        for method, values in forecasts(counts[:end], weeks).items():
            errors.setdefault(method, []).append(np.abs(values - counts[end:end + weeks]).sum())
    tried = {method: sum(e) + 1e-6 for method, e in errors.items() if len(e) == len(ends)} or {"recent": 1.0}
    ahead = forecasts(counts, weeks)
    return np.average([ahead[m] for m in tried], axis=0, weights=[(min(tried.values()) / e) ** 4 for e in tried.values()])
