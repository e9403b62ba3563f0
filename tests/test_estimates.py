"""Estimates stay within their stated error of the exact answers; numbering keeps its laws."""

import os

from tests.compare import duckdb_rows
from tidemark.plans import changelog, resample, source
from tidemark.plans.sqltext import batch_time_sql


def exact(sql, tables):
    _, rows = duckdb_rows(sql, tables)
    return list(rows.elements())


def test_distinct_players_per_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    want = dict(exact(f"""SELECT sourceFile, count(DISTINCT idPlayer) FROM lobby_stats_changes
                          WHERE {batch_time_sql()} IS NOT NULL GROUP BY 1""", tables))
    got = {r["sourceFile"]: r["approx_players"] for r in changelog.approx_distinct_players_per_batch(spark, tables).collect()}
    assert set(got) == set(want)
    assert all(abs(got[f] - want[f]) <= 0.05 * want[f] for f in want)


def test_lag_quantiles(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lag = f"epoch({batch_time_sql()}) - epoch(dtCreatedAt)"
    rows = exact(f"""SELECT Op, {lag} FROM lobby_stats_changes
                     WHERE {batch_time_sql()} IS NOT NULL AND dtCreatedAt IS NOT NULL AND Op IN ('I','U','D')""",
                 tables)
    got = {r["Op"]: r for r in changelog.approx_change_lag_quantiles(spark, tables).collect()}
    for op in ("I", "U", "D"):
        values = sorted(v for o, v in rows if o == op)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((q + 0.01) * len(values)))]
            assert lo <= got[op][col] <= hi


def test_hot_players(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    shares = dict(exact("""SELECT idPlayer, count(*) / sum(count(*)) OVER () FROM lobby_stats_source
                           WHERE idPlayer IS NOT NULL GROUP BY 1""", tables))
    got = {r["idPlayer"]: r["share"] for r in source.approx_hot_players(spark, tables).collect()}
    assert {p for p, s in shares.items() if s >= 0.012} <= set(got)
    assert all(shares[p] >= 0.008 and abs(shares[p] - s) <= 0.001 for p, s in got.items())


def test_assign_next_ids_laws(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = resample.assign_next_ids(spark, tables).collect()
    top = exact("SELECT coalesce(max(idLobbyGame), 0) FROM lobby_stats_source", tables)[0][0]
    inserts = exact("SELECT count(*) FROM lobby_stats_changes WHERE Op = 'I'", tables)[0][0]
    ids = sorted(r["idLobbyGame"] for r in rows)
    assert ids == list(range(top + 1, top + 1 + inserts))

    def order(r):
        return [(v is not None, v or 0) for v in (r["oldIdLobbyGame"], r["idPlayer"], r["dtCreatedAt"], r["sourceFile"])]
    by_id = sorted(rows, key=lambda r: r["idLobbyGame"])
    keys = [order(r) for r in by_id]
    assert keys == sorted(keys)
