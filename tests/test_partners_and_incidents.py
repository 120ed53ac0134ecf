"""Partners of products and overheat incidents against brute force on small random input."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from eventide.plans import baskets, sensors


def brute_partners(rows: set[tuple[str, str]]) -> dict:
    orders: dict[str, set[str]] = {}
    for order, product in rows:
        orders.setdefault(product, set()).add(order)
    out = {}
    for product, own in orders.items():
        shared = sorted((-len(own & theirs), other) for other, theirs in orders.items()
                        if other != product and own & theirs)
        for place, (n, other) in enumerate(shared[:10], 1):
            out[product, place] = (other, -n, -n / len(own))
    return out


@pytest.mark.parametrize("listed", [1, 4, 1000])
def test_partners_equal_brute_force_whatever_the_order_size(spark, listed):
    rng = random.Random(5)
    products = [f"p{i:02d}" for i in range(40)] + ["é", "P01"]
    rows = {(f"o{o}", p) for o in range(60) for p in rng.sample(products, rng.choice([1, 2, 3, 6]))}
    # Two orders of nearly everything, and products that are in no other order.
    rows |= {("all", p) for p in products} | {("most", p) for p in products[5:]}
    rows |= {("all", f"only{i}") for i in range(30)}
    got = baskets.best_partners(spark.createDataFrame(sorted(rows), "order_id string, product_id string"),
                                listed_products=listed).collect()
    assert {(r.product_id, r.place): (r.other_product_id, r.orders_together, r.share)
            for r in got} == brute_partners(rows)


def brute_incidents(readings: list[tuple[int, int, int]]) -> list[tuple]:
    """Merged triples of (seconds, offset, temperature) less than three minutes long."""
    alarms = [t for t in combinations(sorted(readings), 3) if t[2][0] - t[0][0] < 180]
    merged: list[list] = []
    for alarm in sorted(alarms, key=lambda t: (t[0][0], t[2][0])):
        if merged and alarm[0][0] <= merged[-1][1]:
            last = merged[-1]
            last[1], last[2] = max(last[1], alarm[2][0]), last[2] + 1
            last[3] |= set(alarm)
        else:
            merged.append([alarm[0][0], alarm[2][0], 1, set(alarm)])
    out = []
    for start, end, n, members in merged:
        peak = max(m[2] for m in members)
        out.append((start, end, n, len(members), peak, min(m[0] for m in members if m[2] == peak)))
    return out


def test_incidents_equal_merged_triples(spark, tmp_path):
    rng = random.Random(8)
    base = dt.datetime(2026, 3, 2, 23, 30)
    rows, expected = [], {}
    kinds = {"dense": [0, 5, 60, 89, 90], "loose": [60, 90, 91, 179, 180, 400],
             "edge": [0, 90, 180], "chain": [89]}
    for partition, (sensor, gaps) in enumerate(kinds.items()):
        at, own = 0, []
        for offset in range(70):
            at += rng.choice(gaps)
            own.append((at, offset, rng.randint(40, 45)))
        expected[sensor] = brute_incidents(own)
        rows += [(partition, offset, base, sensor, "gate", str(temp), None, None,
                  str(base + dt.timedelta(seconds=at))) for at, offset, temp in own]
    rows += rows[:9] + [(9, 1, base, "dense", "gate", "39", None, None, str(base))]
    spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_ts timestamp, sensor_mac string, "
                          "device_mac string, temperature string, dampness string, pressure string, "
                          "reading_time string").write.parquet(str(tmp_path / "sensor_readings.parquet"))
    got: dict[str, list] = {}
    for r in sensors.overheat_incidents(spark, str(tmp_path)).orderBy("start_time").collect():
        seconds = [int((t - base).total_seconds()) for t in (r.start_time, r.end_time, r.peak_time)]
        got.setdefault(r.sensor_mac, []).append(
            (seconds[0], seconds[1], r.alarms, r.hot_readings, r.temp_max, seconds[2]))
    assert got == {k: v for k, v in expected.items() if v}
