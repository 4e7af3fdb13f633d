"""Customer jobs against plain Python on the test tables, odd ones included."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from math import isfinite, log

import numpy as np
import pytest

from weft.operators import purchases
from weft.plans import customer_jobs

FOLDERS = ["sf0.01", "odd"]


def orders_of(spark, path):
    rows = spark.read.parquet(f"{path}/orders.parquet").collect()
    rows = [(r["o_custkey"], r["o_orderdate"], r["o_totalprice"]) for r in rows]
    return [r for r in rows if None not in r and isfinite(r[2])]


@pytest.mark.parametrize("folder", FOLDERS)
def test_segments(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    known = {r["c_custkey"] for r in spark.read.parquet(f"{path}/customer.parquet").collect()}
    by_customer = defaultdict(list)
    for customer, at, price in orders_of(spark, path):
        if customer in known:
            by_customer[customer].append((at, price))
    latest = max(at for orders in by_customer.values() for at, _ in orders)
    rows = customer_jobs.customer_segments(spark, path).collect()
    assert {r["custkey"] for r in rows} == set(by_customer) and len(rows) == len(by_customer)
    for r in rows:
        orders = by_customer[r["custkey"]]
        assert (r["days"], r["n_orders"]) == ((latest - max(at for at, _ in orders)) // timedelta(days=1), len(orders))
        assert r["spent"] == pytest.approx(sum(price for _, price in orders))

    values = np.array([[r["days"], r["n_orders"], r["spent"]] for r in rows], float)
    scaled = (values - values.mean(0)) / np.where(values.std(0) > 0, values.std(0), 1)
    segment = np.array([r["segment"] for r in rows])
    means = np.array([scaled[segment == s].mean(0) for s in range(3)])
    distance = ((scaled[:, None] - means) ** 2).sum(2)
    own = distance[np.arange(len(rows)), segment]
    assert (own > distance.min(1) + 1e-9).mean() <= 0.05
    assert len(rows) < 1000 or own.sum() <= 0.7 * (scaled**2).sum()


def test_values_that_never_vary_are_scaled_to_zero(spark):
    rows = spark.createDataFrame([(1, 0.1, 5), (2, 0.1, 7)], "id int, same double, n int")
    found = purchases.standardized(rows, ["same", "n"]).orderBy("id").collect()
    assert [r["features"].toArray().tolist() for r in found] == [[0, -1], [0, 1]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_order(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    times = defaultdict(set)
    for customer, at, _ in orders_of(spark, path):
        times[customer].add(at)
    latest = max(max(t) for t in times.values())
    expected = {}
    for customer, t in times.items():
        t = sorted(t)
        for i, at in enumerate(t):
            until = t[i + 1] if i + 1 < len(t) else latest
            expected[customer, at] = (i + 1, (until - at) / timedelta(days=1), float(i + 1 < len(t)))
    rows = customer_jobs.next_order_forecast(spark, path).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert (r["nth"], r["days"], r["seen"]) == pytest.approx(expected[r["custkey"], r["ordered_at"]])

    scales = [log(r["quantiles"][1] / r["quantiles"][0]) / 0.9435 for r in rows]
    assert min(scales) > 0 and max(scales) == pytest.approx(min(scales))
    fitted = [r for r in rows if r["days"] > 0]
    balance = sum((r["days"] / r["prediction"]) ** (1 / scales[0]) for r in fitted)
    assert balance == pytest.approx(sum(r["seen"] for r in fitted), rel=0.01)
