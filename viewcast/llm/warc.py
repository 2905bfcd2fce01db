"""WARC archives of web pages: a distributed writer and a PySpark data source.

``write_archives`` writes records through Spark's text writer, so archives land on any
storage Spark writes to, and a lost task is simply written again. Pages with equal
payloads are stored once: the others become ``revisit`` records that refer to it.

The ``warc`` data source plans one partition per archive (small ones share a partition),
reads each record's headers first, and tests the filters that Spark hands down, on the
record type or any other header column, before it touches the payload. With option
``payload=false`` payloads are never decoded.
"""

from __future__ import annotations

import gzip
import operator
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull, StringStartsWith

from viewcast.llm.common import work_dir
from viewcast.plans.common import table

#: Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 100
RECORDS_PER_FILE = 20_000
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_PREFIX = "urn:page:"
#: Columns taken from the headers, with their WARC names.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Writes one record per page as gzipped WARC files below ``path``.

    Of the pages with equal payloads of at least ``MIN_SHARED_BYTES`` bytes, that with the
    smallest id is a ``response`` and the others ``revisit`` it. A missing payload is empty,
    a missing url leaves its header out. Payload digests are SHA-256. Other columns of
    ``pages`` are ignored.
    """
    rows = pages.select(
        F.col(id_column).cast("string").alias("id"),
        F.regexp_replace(F.col(url_column).cast("string"), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"),
        F.sha2(F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary"), 256).alias("digest"),
    )
    shared = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"))
    shared = shared.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("id", F.sha2(F.col("html").cast("binary"), 256).alias("digest"))
    firsts = shared.groupBy("digest").agg(F.min("id").cast("string").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    uri = lambda c: F.concat(F.lit(f"<{RECORD_PREFIX}"), F.coalesce(F.col(c), F.lit("")), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri("id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri("first"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    ]
    records = rows.withColumn("block", block).select(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), "block").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


class Archives(InputPartition):
    def __init__(self, files: list[str]):
        self.files = files


def _file_system(path: str):
    from pyarrow import fs

    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over the filters on header columns."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In, IsNull, IsNotNull, StringStartsWith)):
                self.tests.append((column, type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[Archives]:
        from pyarrow import fs

        system, root = _file_system(self.path)
        found = [root] if system.get_file_info(root).type == fs.FileType.File else fs.FileSelector(root)
        listed = system.get_file_info(found)
        files = sorted((i.path, i.size) for i in listed if i.type == fs.FileType.File and i.base_name[0] not in "._")
        parts, size = [], 0
        for name, own in files:
            if not parts or size + own > PARTITION_BYTES:
                parts.append([])
                size = 0
            parts[-1].append(name)
            size += own
        return [Archives(p) for p in parts] or [Archives([])]

    def wanted(self, row: dict) -> bool:
        """Whether a record's headers pass the filters taken over."""
        tests = {"EqualTo": operator.eq, "In": lambda a, b: a in b, "StringStartsWith": str.startswith, "IsNotNull": lambda a, _: True}
        return all(row[c] is None if kind == "IsNull" else row[c] is not None and tests[kind](row[c], value) for c, kind, value in self.tests)

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(self.path)
        kinds = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        for name in partition.files:
            with system.open_input_stream(name, compression=None) as raw:
                stream = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
                for row in self.records(stream):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)

    def records(self, stream) -> Iterator[dict]:
        """The wanted records of one archive; a truncated archive raises ``EOFError``."""
        buffered = _Lines(stream)
        while (line := buffered.line()) is not None:
            if not line:
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            fields = _fields(buffered)
            length = int(fields["content-length"])
            row = {c: fields.get(h) for c, h in HEADERS.items()}
            for c in ("record_id", "refers_to"):
                row[c] = row[c] and row[c].strip("<>")
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha256:")
            if not self.wanted(row):
                buffered.skip(length)
                continue
            before = buffered.taken
            row |= {"payload_bytes": length, "payload": None}
            if fields.get("content-type", "").startswith("application/http"):
                buffered.line()
                row["payload_bytes"] = int(_fields(buffered).get("content-length", 0))
            left = length - (buffered.taken - before)
            if self.payload and row["record_type"] != "revisit":
                row["payload"] = buffered.take(left)
            else:
                buffered.skip(left)
            yield row


def _fields(lines: _Lines) -> dict[str, str]:
    fields = {}
    while line := lines.line():
        name, _, value = line.partition(b":")
        fields[name.decode("latin-1").strip().lower()] = value.decode("utf-8", "replace").strip()
    return fields


class _Lines:
    """Reads header lines and blocks of bytes from one stream."""

    def __init__(self, stream):
        self.stream, self.data, self.at, self.taken = stream, b"", 0, 0

    def _more(self) -> bool:
        new = self.stream.read(1 << 20)
        self.data, self.at = self.data[self.at :] + new, 0
        return bool(new)

    def line(self) -> bytes | None:
        """The next line without its end; None at the end of the stream."""
        while (end := self.data.find(b"\r\n", self.at)) < 0:
            if not self._more():
                if self.data[self.at :].strip():
                    raise EOFError("the archive ends within a header")
                return None
        found = self.data[self.at : end]
        self.taken += end + 2 - self.at
        self.at = end + 2
        return found

    def take(self, size: int) -> bytes:
        while len(self.data) - self.at < size:
            if not self._more():
                raise EOFError("the archive ends within a record")
        found = self.data[self.at : self.at + size]
        self.at += size
        self.taken += size
        return found

    def skip(self, size: int) -> None:
        while size:
            step = min(size, 1 << 20)
            self.take(step)
            size -= step


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of the archives in a folder, or of one archive; filters on header columns are tested before payloads are read."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists what the archives hold for each of them."""
    path = f"{work_dir(spark, 'archives')}/warc"
    write_archives(table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_replace(c, f"^{RECORD_PREFIX}", "").cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
