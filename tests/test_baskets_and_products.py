"""Baskets that are cut into pieces, and contacts placed with purchases, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from vestis.operators import baskets, product_costs

T0 = dt.datetime(2026, 1, 31, 12)


def test_large_baskets_give_the_same_pairs_in_pieces(spark):
    rows = [(f"c{i % 7}", T0, f"p{i * i % 23:02d}") for i in range(200)] + [(None, T0, "p00"), ("c0", T0, None)]
    lines = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz, product_id string")
    whole = {tuple(r) for r in baskets.companions(lines).collect()}
    assert whole and whole == {tuple(r) for r in baskets.companions(lines, piece=3).collect()}


def test_contacts_go_to_the_latest_purchase_of_the_last_thirty_days(spark):
    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    lines = spark.createDataFrame([("a", T0), ("a", T0), ("a", T0 + day), ("b", T0)], "customer_id string, order_date timestamp_ntz")
    asked = {T0 - tick: None, T0: T0, T0 + day - tick: T0, T0 + day: T0 + day, T0 + 31 * day - tick: T0 + day, T0 + 31 * day: None}
    contacts = spark.createDataFrame([("a", at, 2) for at in asked] + [("a", T0, 1), (None, T0, 5), ("stranger", T0, 3)],
                                     "customer_id string, contacted_at timestamp_ntz, n_contacts int")
    found = sorted(map(tuple, product_costs.contacts_by_purchase(lines, contacts).collect()), key=str)
    expected = [("a", bought, 3 if at == T0 else 2) for at, bought in asked.items()] + [("stranger", None, 3)]
    assert found == sorted(expected, key=str)
