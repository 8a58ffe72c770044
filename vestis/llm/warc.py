"""Web archives (WARC 1.1) with an index that comes first.

Tasks write archives of one gzip member per record and return where each record
lies: archive, offset, length, url and payload digest.  Readers select index
rows with ordinary filters; tasks then fetch those records in the order in which
they lie, and neighbours come with one read.

A payload that occurs more than once is stored once, in a ``response`` record;
the other records revisit it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vestis.sources.files import OpenFiles, new_file

INDEX = ("id long, url string, record_type string, payload_digest string, payload_bytes long, "
         "archive string, offset long, length long")
RECORD = ("id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_OFTEN = 10_000


def record_name(number: int | None) -> str:
    return f"<urn:vestis:record:{number}>"


def _number(name: bytes | None) -> int | None:
    found = re.fullmatch(rb"<urn:vestis:record:(-?\d+)>", name or b"")
    return int(found[1]) if found else None


def _member(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + gzip.flush()


def _target(url: str | None) -> str | None:
    """The url with control characters and spaces escaped, which would break the header."""
    return None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def _archive(folder: str, date: str, archive_bytes: int, schema: pa.Schema):
    """Write records and return their index rows."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, name, at = None, "", 0
        for batch in batches:
            rows = []
            payloads = batch.column("payload").cast(pa.binary())
            facts = batch.select(["id", "url", "digest", "first_id"]).to_pylist()
            for fact, payload in zip(facts, payloads):
                if stream is None or at >= archive_bytes:
                    if stream is not None:
                        stream.close()
                    name, stream = new_file(folder, ".warc.gz")
                    at = stream.write(_member({
                        "WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:vestis:archive:{name}>", "WARC-Date": date,
                        "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                payload = payload.as_py()
                original = fact["first_id"]
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                kind = "response" if original is None else "revisit"
                member = _member({
                    "WARC-Type": kind, "WARC-Record-ID": record_name(fact["id"]), "WARC-Date": date,
                    "WARC-Target-URI": _target(fact["url"]), "WARC-Payload-Digest": f"sha256:{fact['digest']}",
                    "WARC-Profile": None if original is None else _PROFILE,
                    "WARC-Refers-To": None if original is None else record_name(original),
                    "Content-Type": "application/http; msgtype=response"}, http + (payload if original is None else b""))
                stream.write(member)
                rows.append((fact["id"], fact["url"], kind, fact["digest"], len(payload), name, at, len(member)))
                at += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                             [pa.array([], f.type) for f in schema], schema=schema)
        if stream is not None:
            stream.close()

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_shared_bytes: int = 100, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write one record per row to archives in ``folder`` and return their index.

    Of the rows with equal payloads of at least ``min_shared_bytes``, that with
    the smallest id is a ``response`` and the others revisit it.  Smaller
    payloads are always stored, a null one as an empty text.  Rows that repeat
    the smallest id, and rows without an id, are responses too.  A null url
    gives a record without a target.  An empty table gives no archives and an
    empty index.  Other columns take no part.

    The index is a Parquet table in ``folder``; each call needs a folder of its own."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit(""))
    rows = (pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    shared = F.octet_length("payload") >= min_shared_bytes
    (rows.where(shared).groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
     .write.parquet(f"{folder}/shared"))
    groups = spark.read.parquet(f"{folder}/shared")
    # The largest groups, a bounded number, go to every task; their rows and
    # those that share nothing are dealt out evenly for the join with the others.
    largest = groups.orderBy(F.desc("n"), "digest").limit(_OFTEN).select("digest", F.col("first_id").alias("often"))
    others = groups.join(F.broadcast(largest), "digest", "left_anti").select("digest", "first_id", F.lit(0).alias("deal"))
    settled = F.col("often").isNotNull() | ~shared
    first = F.when(shared, F.coalesce("often", "first_id"))
    found = (rows.join(F.broadcast(largest), "digest", "left")
             .withColumn("deal", F.when(settled, 1 + F.pmod(F.xxhash64("id", "url"), F.lit(1_000_000))).otherwise(0).cast("int"))
             .join(others, ["digest", "deal"], "left")
             .select("id", "url", "payload", "digest", F.when(F.col("id") != first, first).alias("first_id")))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = StructType.fromDDL(INDEX)
    (found.mapInArrow(_archive(f"{folder}/archives", date, archive_bytes, to_arrow_schema(index)), index)
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def parse_record(member: bytes) -> dict:
    """Fields of one record; its payload is checked against its digest."""
    head, rest = zlib.decompress(member, 31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, payload = rest[:int(fields[b"Content-Length"])].split(b"\r\n\r\n", 1)
    kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields[b'WARC-Record-ID'].decode()}")
    n_bytes = len(payload) if kind == "response" else int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"id": _number(fields[b"WARC-Record-ID"]), "record_type": kind, "refers_to": _number(fields.get(b"WARC-Refers-To")),
            "payload_digest": digest, "payload_bytes": n_bytes, "payload": payload.decode() if kind == "response" else None}


def _ranges(places: list[dict], most_gap: int, most_bytes: int) -> Iterator[list[dict]]:
    """Neighbouring records that one read may fetch together."""
    own: list[dict] = []
    for place in places:
        if own and (place["archive"] != own[0]["archive"] or place["offset"] - own[-1]["offset"] - own[-1]["length"] > most_gap
                    or place["offset"] + place["length"] - own[0]["offset"] > most_bytes):
            yield own
            own = []
        own.append(place)
    if own:
        yield own


def _fetch(folder: str, most_gap: int, most_bytes: int, schema: pa.Schema):
    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = OpenFiles(folder)
        for batch in batches:
            for places in _ranges(batch.to_pylist(), most_gap, most_bytes):
                archive, begin = archives.get(places[0]["archive"]), places[0]["offset"]
                archive.seek(begin)
                data = memoryview(archive.read(places[-1]["offset"] + places[-1]["length"] - begin))
                rows = [parse_record(data[p["offset"] - begin:][:p["length"]]) | {"url": p["url"]} for p in places]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return fetch


def read_records(index: DataFrame, folder: str, keep_payload: bool = True, most_gap: int = 1 << 16,
                 most_bytes: int = 1 << 22, task_bytes: int = 1 << 27) -> DataFrame:
    """The records that the rows of ``index`` name, from the archives in ``folder``.

    Each row gives id, url, record_type, refers_to (the id of the response that a
    revisit stands for), payload_digest, payload_bytes and, unless left out,
    payload (null for revisits).  Reads skip gaps of more than ``most_gap`` bytes
    and take at most ``most_bytes`` at once, or one record; a task fetches about
    ``task_bytes``.  A record that does not match its digest is an error.  Index rows that repeat give repeated
    records; no rows give none."""
    record = StructType([f for f in StructType.fromDDL(RECORD) if keep_payload or f.name != "payload"])
    n_tasks = max(index.sparkSession.sparkContext.defaultParallelism, (index.agg(F.sum("length")).first()[0] or 0) // task_bytes)
    return (index.select("url", "archive", "offset", "length")
            .repartitionByRange(n_tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(_fetch(f"{folder}/archives", most_gap, most_bytes, to_arrow_schema(record)), record))
