"""Days on which the sales level of a product changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores closer than this are equal but for rounding.
TIE = 1e-9


def best_cuts(demand: np.ndarray) -> list[int]:
    """The cuts that divide daily ``demand`` into runs with the highest score, as first days of a run.

    A run of total ``s`` over ``L`` days scores ``s * ln(s / L)``, and each cut costs
    the log of the number of days.  Equal scores go to fewer cuts, then to the
    earliest first cut, and so on.  Works from the last day back: what follows a cut
    is best on its own.
    """
    days = len(demand)
    total = np.r_[0, np.cumsum(demand)].astype(float)
    score, cuts, then = np.zeros(days + 1), np.full(days + 1, -1), np.zeros(days + 1, dtype=int)
    score[days] = np.log(days)  # the end of the last run is no cut
    for i in range(days - 1, -1, -1):
        s, length = total[i + 1 :] - total[i], np.arange(1, days - i + 1)
        value = s * np.log(np.maximum(s, 1) / length) + score[i + 1 :] - np.log(days)
        equal = np.flatnonzero(value >= value.max() - TIE)
        j = equal[np.argmin(cuts[i + 1 :][equal])]
        score[i], cuts[i], then[i] = value[j], cuts[i + 1 + j] + 1, i + 1 + j
    found, i = [], then[0]
    while i < days:
        found.append(int(i))
        i = then[i]
    return found


def demand_shifts(daily: DataFrame) -> DataFrame:
    """``product_id, shift_day, mean_before, mean_after`` from ``product_id, day, n``.

    All products are judged over the same days, from the first to the last with any
    sale.  A product's series is as long as this span, whatever its sales.
    """
    schema = "product_id bigint, shift_day date, mean_before double, mean_after double"
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return daily.sparkSession.createDataFrame([], schema)
    days = (last - first).days + 1

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        demand = np.zeros(days, dtype=np.int64)
        demand[rows["at"]] = rows["n"]
        cuts = best_cuts(demand)
        means = [float(run.mean()) for run in np.split(demand, cuts)]
        return pd.DataFrame({
            "product_id": rows["product_id"].iloc[0], "cut": np.array(cuts, dtype=np.int32),
            "mean_before": means[:-1], "mean_after": means[1:],
        })

    placed = daily.select("product_id", F.datediff("day", F.lit(first)).alias("at"), "n")
    cuts = placed.groupBy("product_id").applyInPandas(shifts, "product_id bigint, cut int, mean_before double, mean_after double")
    return cuts.select("product_id", F.date_add(F.lit(first), F.col("cut")).alias("shift_day"), "mean_before", "mean_after")
