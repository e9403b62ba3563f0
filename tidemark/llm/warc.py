"""WARC web archives as a Spark data source, and the archiving of web pages with repeated payloads stored once.

``spark.read.format("warc")`` plans groups of archive files as partitions. Filters on
header columns are tested on a record's header alone; the payload of a record that
fails, or of any record if the column isn't asked for, is passed over unread.

Load the archives anew for each query with filters: Spark 4.1 keeps the filters that a
loaded DataFrame has handed to its reader, and applies them to later queries of it.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull, StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import ensure_checkpoint_dir, materialize, read_table

# Columns that come straight from a header field.
FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type",
}
COLUMNS = ", ".join(f"{name} string" for name in FIELDS) + ", payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PARTITION_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
SHORTEST_REVISIT = 100  # shorter payloads are always stored


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    path = re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


@dataclass
class Archives(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


def read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the blank line, by lower-case name; a line that starts with a space goes on with the last one."""
    fields, name = {}, ""
    while (line := stream.readline().rstrip(b"\r\n").decode("utf-8", "replace")):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def predicate(condition: Filter) -> tuple[str, Callable[[str | None], bool]] | None:
    """The column of a filter and its test on a header value; None if only Spark can apply it."""
    column = condition.attribute[0] if len(getattr(condition, "attribute", ())) == 1 else None
    if column not in FIELDS:
        return None
    match condition:
        case EqualTo(value=value):
            return column, lambda found: found == value
        case In(value=values):
            return column, lambda found: found in values
        case StringStartsWith(value=start):
            return column, lambda found: found is not None and found.startswith(start)
        case IsNotNull():
            return column, lambda found: found is not None
        case IsNull():
            return column, lambda found: found is None
    return None


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.schema = options["path"], schema
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if predicate(condition):
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[Archives]:
        """Files in groups of about ``partitionBytes``; a larger file is a group of its own. Hidden files are left out."""
        store, path = open_store(self.path)
        groups, room = [], 0
        for file in sorted(store.get_file_info(fs.FileSelector(path, recursive=True)), key=lambda f: f.path):
            if file.type != fs.FileType.File or file.base_name[0] in "._":
                continue
            if not groups or file.size > room:
                groups.append(Archives([]))
                room = self.partition_bytes
            groups[-1].paths.append(file.path)
            room -= file.size
        return groups

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(self.path)
        schema, rows, size = to_arrow_schema(self.schema), [], 0
        for path in partition.paths if partition else []:
            with store.open_input_file(path) as raw:
                plain = io.BufferedReader(raw, 1 << 20)
                stream = gzip.GzipFile(fileobj=plain) if plain.peek(2)[:2] == b"\x1f\x8b" else plain
                for record in self.records(stream, path):
                    rows.append(record)
                    size += 256 + len(record.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, stream: io.BufferedIOBase, path: str) -> Iterator[dict]:
        """The records of one archive that pass the filters; a damaged archive is an error."""
        tests = [predicate(condition) for condition in self.conditions]
        wanted = [name for name in self.schema.names if name in FIELDS]
        sized, read = "payload_bytes" in self.schema.names, "payload" in self.schema.names
        while (line := stream.readline()):
            if not line.strip():
                continue
            fields = read_fields(stream) if line.startswith(b"WARC/") else {}
            if not fields.get("content-length", "").isdigit():
                raise ValueError(f"{path}: no WARC record where one should start")
            left = int(fields["content-length"])
            header = {name: fields.get(FIELDS[name].lower()) for name in FIELDS}
            digest = header["payload_digest"]
            header["payload_digest"] = digest and digest.rpartition(":")[2]
            if not all(test(header[column]) for column, test in tests):
                self.skip(stream, left, path)
                continue
            record = {name: header[name] for name in wanted}
            if sized or read:
                stated = None
                if (header["content_type"] or "").startswith("application/http"):
                    message = HttpHead(stream, left)
                    left, stated = message.left, message.content_length
                revisit = header["record_type"] == "revisit"
                record["payload_bytes"] = stated if revisit else left
                if read and not revisit:
                    record["payload"] = stream.read(left)
                    if len(record["payload"]) < left:
                        raise ValueError(f"{path}: ends within a record")
                    left = 0
            self.skip(stream, left, path)
            yield record

    @staticmethod
    def skip(stream: io.BufferedIOBase, size: int, path: str) -> None:
        """Pass over the rest of a record; in a plain file this reads nothing."""
        if size:
            stream.seek(size - 1, io.SEEK_CUR)
            if not stream.read(1):
                raise ValueError(f"{path}: ends within a record")


class HttpHead:
    """The head of an HTTP message: the bytes of the record that are left after it, and its stated content length."""

    def __init__(self, stream: io.BufferedIOBase, size: int):
        self.left, self.content_length = size, None
        while self.left > 0:
            line = stream.readline(self.left)
            self.left -= len(line)
            if not line.strip():
                break
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length" and value.strip().isdigit():
                self.content_length = int(value)


@dataclass
class Written(WriterCommitMessage):
    """A file that a task has written under a hidden name, and the name it is to get."""

    hidden: str
    final: str


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task. Files get their names when all tasks have ended, so that readers see whole archives."""

    def __init__(self, options: dict[str, str]):
        self.path, self.suffix = options["path"], ".warc.gz" if options.get("compression", "gzip") == "gzip" else ".warc"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written | None:
        store, path = open_store(self.path)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}{self.suffix}"
        written = Written(f"{path}/.{name}", f"{path}/{name}")
        with store.open_output_stream(written.hidden, compression=None) as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    record = warc_record(row)
                    file.write(gzip.compress(record, 3, mtime=0) if self.suffix.endswith("gz") else record)
        return written

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = open_store(self.path)
        for written in filter(None, messages):
            store.move(written.hidden, written.final)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = open_store(self.path)
        for written in filter(None, messages):
            store.delete_file(written.hidden)


def warc_record(row: dict) -> bytes:
    """One record; a revisit keeps the HTTP head with the payload's size, but not the payload."""
    payload, revisit = row.get("payload") or b"", row["record_type"] == "revisit"
    size = row.get("payload_bytes")
    head = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % (len(payload) if size is None else size)
    fields = {FIELDS[name]: row.get(name) for name in FIELDS}
    fields["Content-Type"] = "application/http;msgtype=response"
    fields["WARC-Date"] = row.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields["WARC-Payload-Digest"] = row.get("payload_digest") and f"sha256:{row['payload_digest']}"
    fields["WARC-Profile"] = SAME_PAYLOAD if revisit else None
    block = head if revisit else head + payload
    lines = [f"{name}: {re.sub('[\r\n]+', ' ', str(value))}\r\n" for name, value in fields.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


class WarcDataSource(DataSource):
    """Reads WARC files, gzipped or not, below ``path``; a schema with some of the columns reads only those."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added: write to a new folder")
        return WarcWriter(dict(self.options))


def use_warc(spark: SparkSession) -> None:
    """Make the format "warc" known to a session, filters included."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write a record for every page (page_id, url, html) to archives below ``path``.

    Of the pages with equal html of at least 100 bytes, the one with the smallest
    page_id is stored; the others become revisits that refer to it. Only the digests of
    repeated payloads are joined back.

    Odd input: null html is an empty payload; a null url is left out. Pages without
    page_id are stored in full, as are all rows of the smallest page_id. Line breaks in
    an address become spaces. Other columns are ignored.
    """
    use_warc(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("target_uri"), payload.alias("payload"))
    records = records.withColumn("payload_digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.length("payload").cast("long"))
    stored = (records.where((F.col("payload_bytes") >= SHORTEST_REVISIT) & F.col("page_id").isNotNull())
              .groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    revisit = F.col("first") < F.col("page_id")
    joined = records.join(materialize(stored, "repeated-payloads"), "payload_digest", "left")
    joined.select(
        page_address("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, page_address("first")).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(revisit, None).otherwise(F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def page_address(column: str) -> F.Column:
    return F.concat(F.lit("<urn:x-page:"), F.col(column).cast("string"), F.lit(">"))


def page_number(column: str) -> F.Column:
    return F.regexp_extract(column, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, and list the records as they are read back; stored payloads are digested anew."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    archive_pages(read_table(spark, tables_dir, "pages"), path)
    return spark.read.format("warc").load(path).select(
        page_number("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
        page_number("refers_to").alias("refers_to"))
