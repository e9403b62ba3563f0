"""Change lifecycles per key against a brute-force statement of the same order."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cmp_to_key

from tidemark.operators.inspect import change_lifecycles

KEYS = ["g", "p"]
SCHEMA = "g bigint, p bigint, v int, dtCreatedAt timestamp_ntz, Op string, sourceFile string"
BATCH = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}_\d{2}_\d{2})\.csv$")


def _batch_time(path):
    m = BATCH.match(path.rsplit("/", 1)[-1])
    return datetime.strptime(m.group(1), "%Y-%m-%d %H_%M_%S") if m else None


def _later_first(a, b):
    """Negative when ``a`` ranks before ``b``: time and batch descending nulls last, the rest ascending nulls first."""
    for i, desc in ((3, True), (6, True), (2, False), (4, False), (5, False)):
        x, y = a[i], b[i]
        if x == y:
            continue
        if x is None:
            return 1 if desc else -1
        if y is None:
            return -1 if desc else 1
        c = (x > y) - (x < y)
        return -c if desc else c
    return 0


def _brute(rows):
    groups = defaultdict(list)
    for r in rows:
        bt = _batch_time(r[5])
        if r[0] is None or r[1] is None or bt is None:
            continue
        groups[(r[0], r[1])].append(tuple(r) + (bt,))
    out = defaultdict(lambda: [0, 0, 0])
    for members in groups.values():
        ranked = sorted(members, key=cmp_to_key(_later_first))
        acc = out[(ranked[-1][4], ranked[0][4])]
        acc[0] += 1
        acc[1] += len(members)
        acc[2] = max(acc[2], len(members))
    return Counter({(f, l, *v): 1 for (f, l), v in out.items()})


def test_lifecycles_match_brute_force(spark):
    # Made-up change rows covering the awkward cases of a landed log.
    t0 = datetime(2024, 6, 1, 10, 0, 0)
    a = "raw/cdc/t/2024-06-01 10_00_00.csv"
    b = "raw/cdc/t/2024-06-02 10_00_00.csv"
    stray = "raw/cdc/t/notes.txt"
    rows = [
        (1, 1, 1, t0, "I", a), (1, 1, 2, t0 + timedelta(hours=1), "U", b), (1, 1, 3, t0 + timedelta(hours=2), "D", b),
        (1, 2, 1, None, "U", a), (1, 2, 2, t0, "I", a),
        (2, 2, 5, t0, "U", b), (2, 2, 3, t0, "D", b), (2, 2, None, t0, "I", b),
        (3, None, 1, t0, "I", a),
        (3, 3, 1, t0, "I", stray),
        (4, 4, 1, t0, None, a),
        (5, 5, 1, t0, "I", a), (5, 5, 1, t0, "I", a),
        (6, 6, 1, t0, "I", a), (6, 6, 1, t0, "I", b),
    ]
    # One key holding most of the rows, spread over several partitions.
    rows += [(2, 1, i, t0 + timedelta(seconds=i), "U", b) for i in range(1, 400)]
    rows += [(2, 1, 0, t0, "I", a)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = Counter(tuple(r) for r in change_lifecycles(df, KEYS).collect())
    assert got == _brute(rows)
    assert ("I", "U", 1, 400, 400) in got
    assert ("I", "D", 1, 3, 3) in got
    # (1, 2): a null time ranks earliest; (2, 2): an exact tie on time and batch
    # is broken by the value, nulls first for the latest pick.
    assert ("U", "I", 2, 5, 3) in got
    assert (None, None, 1, 1, 1) in got


def test_lifecycles_same_on_any_partitioning(spark):
    t0 = datetime(2024, 6, 1, 10, 0, 0)
    f = "raw/cdc/t/2024-06-01 10_00_00.csv"
    rows = [(k % 3, k % 2, k % 5, t0 + timedelta(seconds=k % 4), "IUD"[k % 3], f) for k in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    one = Counter(tuple(r) for r in change_lifecycles(df.coalesce(1), KEYS).collect())
    many = Counter(tuple(r) for r in change_lifecycles(df.repartition(7), KEYS).collect())
    assert one == many == _brute(rows)
