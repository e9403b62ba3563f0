"""Time columns: source text times, whole seconds and batch labels.

All functions return built-in Column expressions, so they stay inside
whole-stage code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted source time text: a date, optionally followed by a space or T and a
# time with whole seconds and an optional fraction of 1 to 6 digits.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
# Batch label written into change file names: the batch's greatest time.
BATCH_FILE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}_\d{2}_\d{2}\.csv\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text, keep_fraction: bool = False) -> Column:
    """Parse the source's text times into TIMESTAMP_NTZ.

    Surrounding spaces are trimmed; only ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``
    and ``yyyy-MM-ddTHH:mm:ss`` (the last two with an optional 1-6 digit
    fraction) are accepted, and the fields must form a real date and time.
    Anything else is null. Without ``keep_fraction`` the time is cut to whole
    seconds.
    """
    trimmed = F.trim(_col(text))
    normal = F.regexp_replace(trimmed, "T", " ")
    if not keep_fraction:
        normal = F.substring(normal, 1, 19)
    return F.when(trimmed.rlike(EVENT_TIME_PATTERN), normal.try_cast("timestamp_ntz"))


def floor_to_second(ts) -> Column:
    """Cut a TIMESTAMP_NTZ to whole seconds without going through a time zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c))


def format_batch_label(ts) -> Column:
    """The path-safe batch label of a time: ``yyyy-MM-dd HH_mm_ss``, fraction dropped."""
    # From the time's text: date formatting would pass through the session's time zone.
    return F.translate(F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19), ":", "_")


def _label_to_time(name: Column) -> Column:
    stamp = F.concat(F.substring(name, 1, 11), F.translate(F.substring(name, 12, 8), "_", ":"))
    return F.when(name.rlike(BATCH_FILE_PATTERN), stamp.try_cast("timestamp_ntz"))


def parse_batch_label(path) -> Column:
    """Batch time written in a path's last segment, ``yyyy-MM-dd HH_mm_ss.csv``.

    A space may be written ``%20``. Any other name, or a label that is not a
    real time, gives null.
    """
    decoded = F.regexp_replace(_col(path), "%20", " ")
    return _label_to_time(F.substring_index(decoded, "/", -1))


def batch_time_from_path(path) -> Column:
    """Batch time of a landed change file.

    A batch is either one file ``<label>.csv`` or, as Spark writes it, a
    folder ``<label>.csv/`` of ``part-*`` files; both give the label's time.
    """
    # Plain string functions, not an end-anchored regular expression that
    # rescans the path from every position of every row.
    decoded = F.regexp_replace(_col(path), "%20", " ")
    last = F.substring_index(decoded, "/", -1)
    parent = F.substring_index(F.substring_index(decoded, "/", -2), "/", 1)
    return _label_to_time(F.when(last.startswith("part-"), parent).otherwise(last))


def text_time_after_prefilter(text, mark) -> Column:
    """A superset filter on raw text times for "parsed time after ``mark``", pushable to the scan.

    Accepted texts start with ``yyyy-MM-dd`` after optional leading spaces, so
    a text whose time is after the mark either compares at least the mark's
    date as a string or starts with a character below ``0`` (a space). Plain
    string comparisons reach Parquet row-group statistics and JDBC sources; the
    exact parsed comparison is still applied afterwards.
    """
    day = F.substring(F.lit(mark).cast("timestamp_ntz").cast("string"), 1, 10)
    col = _col(text)
    return (col >= day) | (col < F.lit("0"))
