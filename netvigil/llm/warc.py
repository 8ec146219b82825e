"""Web archives of zstd-compressed WARC records that share a dictionary.

Pages of a site repeat their markup, but records must stay readable one by one.
So a dictionary trained on archived records goes into a skippable frame at the
head of every file, and each record is a frame of its own compressed with it.
Equal payloads are stored once; later pages refer to the first.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.words import read_table
from netvigil.session import scratch_path, stored

#: The skippable frame that holds a dictionary: its magic number, then the length.
DICTIONARY_MAGIC = 0x184D2A5D
MIN_SHARED_BYTES = 100
TRAINING_RECORDS = 1000
TRAINING_BYTES = 16_384
DICTIONARY_BYTES = 65_536
LEVEL = 3
#: What Arrow calls the stores that Spark knows under other names.
STORE_NAMES = {"s3a://": "s3://", "s3n://": "s3://", "wasb://": "abfs://", "wasbs://": "abfss://", "dbfs:/": "file:///dbfs/"}


def store_address(path: str) -> str:
    """The address under which Arrow opens a path that is written as for Spark."""
    for known, name in STORE_NAMES.items():
        if path.startswith(known):
            path = name + path.removeprefix(known).lstrip("/")
            return path.replace(".blob.core.windows.net", ".dfs.core.windows.net", 1) if name.startswith("abfs") else path
    return path


def as_records(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """One record per page: payload_bytes, payload_digest, record_type, refers_to and the payload.

    Of equal payloads of at least ``min_bytes``, the page with the smallest
    page_id is the response and the others revisit it. Null html is an empty
    payload. Rows that repeat the smallest page_id are responses too.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    own = own.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2(F.encode("payload", "UTF-8"), 256)})
    first = own.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = stored(first, "shared-payloads")  # of known size, so that the pages of a very common payload can be split among tasks
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.col("first").isNotNull())
    return own.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload_bytes", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _record(page, date: str) -> bytes:
    body = (page.payload or "").encode("utf-8", "replace") if page.record_type == "response" else b""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}\r\n\r\n".encode() + body
    fields = {
        "WARC-Type": page.record_type,
        "WARC-Record-ID": f"<urn:page:{'' if pd.isna(page.page_id) else int(page.page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((page.url or "").split()),
        "WARC-Payload-Digest": f"sha256:{page.payload_digest}",
    }
    if page.record_type == "revisit":
        fields["WARC-Refers-To"] = f"<urn:page:{int(page.refers_to)}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from at most 1000 pages chosen by a hash of their id, 16 KB of each.

    Empty where there are too few pages to learn from; records are then
    compressed without one.
    """
    usable = pages.where("html is not null and page_id is not null")
    chosen = usable.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_RECORDS).distinct()
    heads = usable.select("page_id", F.substring("html", 1, TRAINING_BYTES).alias("head")).join(F.broadcast(chosen), "page_id")
    samples = [row.head.encode("utf-8", "replace") for row in heads.select("head").limit(TRAINING_RECORDS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes() if len(samples) > 7 else b""
    except zstandard.ZstdError:  # samples too small or too alike
        return b""


def write_archives(records: DataFrame, folder: str, dictionary: bytes) -> list[str]:
    """Write one archive per partition below ``folder`` and return their paths.

    ``folder`` must be reachable from every executor. Each attempt of a task
    writes a file of its own, and only files of attempts that succeeded are
    returned, so lost executors and repeated tasks do no harm.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(store_address(folder))
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        count = 0
        with store.open_output_stream(f"{base}/{name}") as out:
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
            for batch in batches:
                for page in batch.itertuples(index=False):
                    out.write(packer.compress(_record(page, date)))
                    count += 1
        if count:
            yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{name}"]})
        else:
            store.delete_file(f"{base}/{name}")

    return sorted(row.path for row in records.mapInPandas(write, "path string").collect())


def archived_pages(path: str) -> Iterator[tuple]:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of each record of an archive.

    Raises ValueError where a payload does not match its digest.
    """
    number = lambda field: int(field[10:-1]) if field and field != "<urn:page:>" else None
    store, name = fs.FileSystem.from_uri(store_address(path))
    with store.open_input_stream(name) as raw:
        magic, size = struct.unpack("<II", raw.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{path} does not start with a dictionary frame")
        dictionary = raw.read(size)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        stream = io.BufferedReader(unpacker.stream_reader(raw, read_across_frames=True), 1 << 16)
        while stream.readline():
            fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
            head, _, payload = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
            stream.read(4)
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"damaged payload of {fields['WARC-Record-ID']} in {path}")
            full = int(head.rpartition(b"Content-Length: ")[2])
            yield number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], full, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To")), payload


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The records of archives, one task per archive, without their payloads."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"]:
                rows = pd.DataFrame([x[:-1] for x in archived_pages(paths[i])], columns=names)
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.range(0, len(paths), 1, max(len(paths), 1)).mapInPandas(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    pages = read_table(spark, data_dir, "pages")
    folder = out_dir or scratch_path(spark, "warc")
    paths = write_archives(as_records(pages), folder, train_dictionary(pages))
    return read_archives(spark, paths).drop("url")
