"""Web archives: exact round trips, filters on headers, and archives that other tools would write; all pages are made up."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from tidemark.llm.warc import WarcReader, archive_pages, archived_pages, use_warc
from tidemark.session import read_table

PAGES = "page_id long, url string, html string"
LONG = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "x" * 100


def pages(spark):
    return spark.createDataFrame(
        [(7, "http://a.example/", LONG), (3, "http://b.example/\r\nWARC-Type: metadata", LONG), (9, None, LONG), (4, "u", "short"), (5, "u", "short"),
         (6, "u", None), (8, "u", ""), (None, "u", LONG), (1, "u", "y" * 300_000), (2, "u", "y" * 300_000), (2, "u", "y" * 300_000)], PAGES)


@pytest.mark.parametrize("size", [1, 1 << 30])
def test_pages_come_back_whole(spark, tmp_path, size):
    path = f"file:{tmp_path}/archive"
    archive_pages(pages(spark).withColumn("payload", F.lit("own")).withColumn("first", F.lit("own")), path)
    read = spark.read.format("warc").option("partitionBytes", size).load(path)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else r.payload.decode(), r.target_uri)
                 for r in read.where("record_id IS NOT NULL").collect())
    a = "<urn:x-page:{}>".format
    n, b = len(LONG.encode()), "http://b.example/ WARC-Type: metadata"
    assert got == sorted([
        (a(7), "revisit", a(3), n, None, "http://a.example/"), (a(3), "response", None, n, LONG, b), (a(9), "revisit", a(3), n, None, None),
        (a(4), "response", None, 5, "short", "u"), (a(5), "response", None, 5, "short", "u"), (a(6), "response", None, 0, "", "u"),
        (a(8), "response", None, 0, "", "u"), (a(1), "response", None, 300_000, "y" * 300_000, "u"),
        (a(2), "revisit", a(1), 300_000, None, "u"), (a(2), "revisit", a(1), 300_000, None, "u")])
    unnamed = spark.read.format("warc").load(path).where("record_id IS NULL").collect()
    assert [r.payload.decode() for r in unnamed] == [LONG]


def test_filters_and_columns_reach_the_reader(spark, tmp_path):
    path = str(tmp_path / "archive")
    archive_pages(pages(spark), path)
    for condition, count in [("record_type = 'revisit'", 4), ("record_type = 'revisit' AND payload_bytes > 1000", 2),
                             ("target_uri LIKE 'http://%'", 2), ("record_id IN ('<urn:x-page:4>', '<urn:x-page:9>')", 2),
                             ("target_uri IS NULL", 1), ("record_type = 'response' OR payload_bytes = 0", 7)]:
        assert spark.read.format("warc").load(path).where(condition).count() == count, condition
    plan = spark.read.format("warc").load(path).where("record_type = 'revisit'")._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan
    ids = spark.read.schema("record_type string").format("warc").load(path)
    assert sorted(r[0] for r in ids.collect()) == ["response"] * 7 + ["revisit"] * 4


def test_unwanted_payloads_are_not_read(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 5000000\r\n\r\n" + b"z" * 5_000_000 + b"\r\n\r\n"
                                      b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: text/plain;\r\n charset=x\r\ncontent-length:2\r\n\r\nok\r\n\r\n")

    class Counted:
        def __init__(self, stream):
            self.stream, self.taken = stream, 0

        def readline(self, *size):
            return self.stream.readline(*size)

        def read(self, size):
            self.taken += size
            return self.stream.read(size)

        def seek(self, *to):
            return self.stream.seek(*to)

    use_warc(spark)
    schema = spark.read.format("warc").load(str(tmp_path)).schema
    reader = WarcReader({"path": str(tmp_path)}, schema)
    assert list(reader.pushFilters([EqualTo(("record_type",), "warcinfo")])) == []
    with open(tmp_path / "a.warc", "rb") as file:
        stream = Counted(file)
        found = list(reader.records(stream, "a"))
    assert [(r["payload"], r["content_type"]) for r in found] == [(b"ok", "text/plain; charset=x")] and stream.taken < 10


def test_damaged_archives_are_errors(spark, tmp_path):
    use_warc(spark)
    whole = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\n123456789\r\n\r\n"
    for name, data in [("cut.warc", whole[:-8]), ("junk.warc", whole + b"junk\r\n"), ("cut.warc.gz", gzip.compress(whole[:-8]))]:
        (tmp_path / name.replace(".", "_")).mkdir()
        path = tmp_path / name.replace(".", "_")
        (path / name).write_bytes(data)
        for columns in ("payload binary", "record_type string"):
            with pytest.raises(Exception, match="ends within a record|no WARC record"):
                spark.read.format("warc").schema(columns).load(str(path)).collect()


def test_all_pages_of_the_table(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "pages").collect()
    texts = {r.page_id: (r.html or "").encode() for r in rows}
    first = {}
    for number, text in sorted(texts.items()):
        first.setdefault(text, number)
    want = {(number, len(text), hashlib.sha256(text).hexdigest(), *(("revisit", first[text]) if len(text) >= 100 and first[text] != number
                                                                     else ("response", None))) for number, text in texts.items()}
    got = archived_pages(spark, f"{data_root}/sf0.001").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_empty_table(spark, tmp_path):
    archive_pages(pages(spark).limit(0), str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0
