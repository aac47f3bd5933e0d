"""Property tests: Spark operators against plain-Python loops of the same rules."""

import collections
import datetime as dt
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockcast import schemas
from stockcast.operators import feed, retail

D0 = dt.date(2024, 1, 1)
FAST = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def greedy_allocation(demands: dict, warehouses: list):
    """The allocation loop: largest products first, nearest warehouses first."""
    remaining = {w: c for w, c, _ in warehouses}
    order_w = sorted(warehouses, key=lambda w: (w[2], w[0]))
    out = {}
    for p, d in sorted(demands.items(), key=lambda kv: (-kv[1], kv[0])):
        if d <= 0:
            continue
        left = d
        for w, cap, _ in order_w:
            take = min(left, remaining[w])
            if take > 0:
                out[(p, w)] = take
                remaining[w] -= take
                left -= take
            if left <= 0:
                break
    return out


def shipment_loop(values, lead=7):
    t = lead * sum(values) / len(values)
    c, prev, out = 0.0, 0, []
    for i, v in enumerate(values):
        c += v
        if c >= t:
            out.append((i, round(c), i - prev, "High" if c > 1.5 * t else "Normal"))
            c, prev = 0.0, i
    if c > 0:
        last = len(values) - 1
        out.append((last, round(c), last - prev, "Normal"))
    return out


@FAST
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 3),
                               st.one_of(st.none(), st.integers(-5, 50)),
                               st.one_of(st.none(), st.floats(0.5, 9.5), st.just(float("nan"))),
                               st.integers(0, 3)), min_size=1, max_size=25),
       parts=st.integers(1, 5))
def test_merge_ignores_row_order_and_partitioning(spark, rows, parts):
    feed_rows = [(p, D0 + dt.timedelta(days=d), v, pr, 0, 0, 1, 0,
                  dt.datetime(2024, 2, 1) + dt.timedelta(hours=h)) for p, d, v, pr, h in rows]
    df = spark.createDataFrame(feed_rows, schemas.DAILY_FEED)
    a = sorted(feed.merge_daily_feed(df).collect(), key=str)
    shuffled = df.repartition(parts, F.rand(seed=parts)).orderBy(F.rand(seed=7))
    b = sorted(feed.merge_daily_feed(shuffled).collect(), key=str)
    assert a == b
    again = sorted(feed.merge_daily_feed(feed.merge_daily_feed(df).unionByName(df)).collect(), key=str)
    assert again == a


def test_cancelled_units_go_back_to_the_newest_sales(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(4000):
        back = draw.random() < 0.4
        ts = dt.datetime(2024, 1, draw.randrange(1, 25), draw.randrange(24))
        units = draw.randrange(1, 60 if draw.random() < 0.1 else 9)
        rows.append((draw.choice(["C1", "C"]) if back else draw.choice(["1", "c1", None]), draw.choice("AB"),
                     None if back else "MUG", -units if back else units, ts, -1.0 if back else 2.0,
                     draw.choice([None, *range(12)]), "Northland", "FY2024"))
    gross, taken, stacks = collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for invoice, code, text, units, ts, _, customer, *_ in sorted(rows, key=lambda r: (r[4].date(), r[3] < 0)):
        if units > 0:
            gross[code, ts.date()] += units
            stacks[customer, code].append([ts.date(), units])
        elif customer is not None:
            stack = stacks[customer, code]
            while units < 0 and stack:
                part = min(-units, stack[-1][1])
                taken[code, stack[-1][0]] += part
                units += part
                stack[-1][1] -= part
                if not stack[-1][1]:
                    stack.pop()
    got = retail.net_sku_demand(spark.createDataFrame(rows, schemas.RETAIL_LINES)).collect()
    assert {(r.stock_code, r.date): (r.gross, r.cancelled, r.demand) for r in got} == {
        k: (n, taken[k], n - taken[k]) for k, n in gross.items()} and len(got) == len(gross)
