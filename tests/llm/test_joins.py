"""Near duplicates and line dedup against plain comparisons of all pairs."""

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import DOCUMENTS, ODD, alike, documents, edited, prose, shingle_set
from tidemark.llm.line_dedup import deduplicate_lines
from tidemark.llm.ngram_join import near_duplicates


def groups_of(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    place = {i: i for i, _ in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if i is not None and j is not None and place[i] < place[j] and alike(a, b):
                    place[j], changed = place[i], True
    return Counter((i, len(s), place.get(i)) for i, s in sets)


def test_components_match_all_pairs(spark):
    base, far = prose(10, 400), prose(11, 300)
    # Copies, near copies at growing distance (chains), a shared passage in unlike texts, and odd rows.
    texts = [base] * 4 + [edited(base, s, n) for n in (1, 4, 9, 14, 20) for s in range(8)]
    texts += [far + " " + prose(50 + s, 200) for s in range(8)] + [prose(99, 5), prose(99, 5).upper()]
    rows = [(100 + k, t) for k, t in enumerate(texts)] + [x if isinstance(x, tuple) else (k, x) for k, x in enumerate(ODD)]
    found = near_duplicates(documents(spark, rows).withColumn("token", F.lit(1)))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(map(tuple, found.collect())) == groups_of(rows)


def lines_kept(rows):
    lines = sorted({(i, k, line) for i, t in rows if i is not None and t is not None for k, line in enumerate(t.split("\n"))})
    sets = [(x, shingle_set(x[2], whole_if_short=False)) for x in lines]
    gone = {x for x, a in sets if any(y[:2] < x[:2] and alike(a, b) for y, b in sets)}
    return Counter((i, None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k, x) not in gone))
                   for i, t in rows)


def test_later_lines_go(spark):
    notice, long = "Read the terms before you use this page", prose(20, 90)
    rows = [(k, "\n".join([notice, prose(30 + k, 12), edited(long, k, k % 4), "the end"])) for k in range(12)]
    rows += [(20, f"{notice}\n{notice.upper()}\n\n{long}"), (21, "")] + [x for x in ODD if isinstance(x, tuple)]
    found = deduplicate_lines(documents(spark, rows).withColumn("line", F.lit("own")))
    assert Counter((r.doc_id, r.text) for r in found.collect()) == lines_kept(rows)
    assert found.columns == [*documents(spark, []).columns, "line", "lines_removed"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert near_duplicates(empty).count() == 0
    assert deduplicate_lines(empty).count() == 0
