"""Shared pieces of the expected-result SQL (DuckDB dialect) used to check the jobs.

Each job module states its expected result in SQL as a top-level constant beside the
job; these helpers only spell out expressions that many of them repeat.
"""

from __future__ import annotations

from tidemark.tables import load_schema

BRONZE_COLUMNS = load_schema("lobby_stats").fieldNames()
SOURCE_COLUMNS = load_schema("lobby_stats_source").fieldNames()


def batch_time_sql(path: str = "sourceFile") -> str:
    """Batch time from a file path whose last segment is ``yyyy-MM-dd HH_mm_ss.csv``."""
    name = f"regexp_extract(replace({path}, '%20', ' '), '[^/]*$')"
    return (f"(CASE WHEN regexp_matches({name}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}_[0-9]{{2}}_[0-9]{{2}}[.]csv$') "
            f"THEN try_strptime(substr({name}, 1, 19), '%Y-%m-%d %H_%M_%S') END)")


def event_time_sql(text: str = "dtCreatedAt", keep_fraction: bool = False) -> str:
    """Source text time parsed strictly; whole seconds unless ``keep_fraction``."""
    trimmed = f"trim({text})"
    normal = f"replace({trimmed}, 'T', ' ')"
    if not keep_fraction:
        normal = f"substr({normal}, 1, 19)"
    return (f"(CASE WHEN regexp_matches({trimmed}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?)?$') "
            f"THEN TRY_CAST({normal} AS TIMESTAMP) END)")


def cols(names, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in names)


def asc_nulls_first(names) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in names)


def latest_change_order(extra_tie_break=("Op", "sourceFile")) -> str:
    """ORDER BY of the latest change per key: time, batch time, then every other column."""
    rest = [c for c in BRONZE_COLUMNS if c not in ("idLobbyGame", "idPlayer", "dtCreatedAt")]
    return ("dtCreatedAt DESC NULLS LAST, bt DESC NULLS LAST, "
            + asc_nulls_first(rest + list(extra_tie_break)))
