"""Results stay exact when one person holds a third of all orders (rows made up for the test)."""

import datetime as dt

import numpy as np

from lifecart.plans import repeat as rpt


def test_first_and_second_purchase_with_a_hot_person(spark):
    rng = np.random.default_rng(21)
    start = dt.datetime(2018, 1, 1, 8)
    rows = []
    for i in range(300):  # the hot person: many orders, several on the same day
        ts = start + dt.timedelta(days=int(rng.integers(0, 200)), hours=int(rng.integers(0, 12)))
        rows.append(("hot", f"h{i:03d}", ts))
    for p in range(200):
        for j in range(int(rng.integers(1, 4))):
            ts = start + dt.timedelta(days=int(rng.integers(0, 200)), hours=int(rng.integers(0, 12)))
            rows.append((f"p{p:03d}", f"o{p:03d}{j}", ts))
    rows.append(("p000", "o000-same", start))  # ties on time resolve to the smallest order id
    rows.append(("p000", "o000-aaaa", start))
    po = spark.createDataFrame(
        [(c, o, t, t.date()) for c, o, t in rows],
        "customer_unique_id string, order_id string, order_purchase_timestamp timestamp, "
        "purchase_date date").repartition(8)
    dates = spark.createDataFrame([(dt.date(2018, 9, 1),)], "analysis_date date")
    got = {r["customer_unique_id"]: (r["first_order_id"], r["first_purchase_datetime"],
                                     r["second_purchase_datetime"])
           for r in rpt.first_orders(po, dates).collect()}

    want = {}
    for c in {r[0] for r in rows}:
        mine = sorted((t, o) for cc, o, t in rows if cc == c)
        first_t, first_o = mine[0]
        later = [t for t, _ in mine if t.date() > first_t.date()]
        want[c] = (first_o, first_t, min(later) if later else None)
    assert got == want
