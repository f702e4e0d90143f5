"""WARC archives of web pages: writing them, and reading them back whole.

A page becomes a response record, whose HTTP message is sent in chunks. Long
messages are cut into segments: the first record and its continuations, which
name it as their origin. A payload that another page already has becomes a
revisit record without content, which names the page that holds it.

Reading reverses this: continuations are grouped by their origin, put in the
order of their numbers and checked against the declared total length, then the
chunks are joined and the payload is checked against its digest.

Archives are written and read by Spark's text files, where records are lines
between marks, so any storage that Spark reaches will do, a lost task is simply
run again, and a task holds one record at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 1 << 14
CHUNK_BYTES = 1 << 12
#: Payloads from this length on are stored once.
LEAST_SHARED = 100

_MARK = b"WARC/1."  # opens every record
_END = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MESSAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORD = (
    "record_id string, record_type string, uri string, payload_digest string, refers_to string, "
    "segment int, origin string, total_bytes long, block binary"
)
_PAGE = (
    "record_id string, record_type string, uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary, copies int"
)
_TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def _packed(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about 4 MB or 10,000 rows."""
    names, types = zip(*(column.split() for column in schema.split(", ")), strict=True)
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if size > 1 << 22 or len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(zip(*held), types)], names)


def _record(block: bytes, **fields: object) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode("utf-8", "surrogatepass") + b"Content-Length: %d\r\n\r\n" % len(block) + block


def _page_records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page."""
    payload, name = page["payload"], page["record_id"]
    uri = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    about = {"WARC_Target_URI": uri, "WARC_Date": date, "WARC_Payload_Digest": f"sha256:{page['digest']}"}
    if page["refers_to"]:
        block = _MESSAGE + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record(block, WARC_Type="revisit", WARC_Record_ID=name, WARC_Refers_To=page["refers_to"], WARC_Profile=_SAME_PAYLOAD, **about)
        return
    chunks = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    block = _MESSAGE + b"Transfer-Encoding: chunked" + _END + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0" + _END
    if len(block) <= segment_bytes:
        yield _record(block, WARC_Type="response", WARC_Record_ID=name, **about)
        return
    yield _record(block[:segment_bytes], WARC_Type="response", WARC_Record_ID=name, WARC_Segment_Number=1, **about)
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = len(block) if at + segment_bytes >= len(block) else None
        yield _record(
            block[at : at + segment_bytes], WARC_Type="continuation", WARC_Record_ID=f"{name[:-1]}:{number}>", WARC_Date=date,
            WARC_Segment_Number=number, WARC_Segment_Origin_ID=name, WARC_Segment_Total_Length=last,
        )


def write_archives(
    pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, least_shared: int = LEAST_SHARED, date: str | None = None
) -> None:
    """Write ``pages`` (``id``, ``url``, ``html``) as compressed WARC files into the new ``folder``.

    Of the pages with equal payloads of at least ``least_shared`` bytes, that
    with the smallest id (null last) holds it and the others revisit it. A null
    html is an empty payload, a null url or id is left out of the record; rows
    that repeat the smallest id all hold the payload.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    own = F.sha2(F.concat_ws(" ", "digest", "url"), 256).substr(1, 16)
    rows = rows.withColumn("record_id", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), own, F.lit(">")))
    shared = F.octet_length("payload") >= least_shared
    holders = (
        rows.filter(shared).groupBy(F.col("digest").alias("same"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("id").isNull(), F.col("id").alias("id"), "record_id")).alias("holder"))
        .filter("n > 1").select("same", "holder")
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("holder.id")), F.col("holder.record_id"))
    placed = rows.join(holders, shared & (F.col("digest") == F.col("same")), "left")
    placed = placed.select("record_id", "url", "digest", "payload", F.when(F.col("same").isNotNull(), refers_to).alias("refers_to"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        yield from _packed(((record,) for page in pages for record in _page_records(page, date, segment_bytes)), "record binary")

    lines = placed.mapInArrow(build, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", _END.decode()).option("compression", "gzip").text(folder)


def _whole_records(pieces: Iterator[tuple[bytes, str]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record; ``pieces`` is what stands between marks, with its file.

    Content may hold the mark itself, so a record takes in pieces until it has its declared length.
    """
    parts, size, need, start, fields, source = [], 0, None, 0, {}, None
    for piece, file in pieces:
        if parts and file != source:
            raise ValueError(f"{source} ends inside a record")
        if not parts and not piece:
            continue  # nothing stands before the first record of a file
        size += len(piece) + len(_MARK) * bool(parts)
        parts.append(piece)
        source = file
        if need is None:
            text = _MARK.join(parts)
            start = text.find(_END) + len(_END)
            if start < len(_END):
                continue
            lines = text[: start - len(_END)].decode("utf-8", "surrogatepass").split("\r\n")[1:]
            fields = {name.strip().lower(): value.strip() for name, value in (line.split(":", 1) for line in lines)}
            need = start + int(fields["content-length"])
        if size >= need:
            yield fields, _MARK.join(parts)[start:need]
            parts, size, need = [], 0, None
    if parts:
        raise ValueError(f"{source} ends inside a record")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path`` as they stand there, one row each.

    Files should be compressed, as is usual: then one task reads a file from its
    start. A plain file that Spark splits inside a record fails the job.
    """
    pieces = spark.read.option("lineSep", _MARK.decode()).text(path)
    pieces = pieces.select(F.col("value").cast("binary").alias("piece"), F.input_file_name().alias("file"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        cut = ((p.as_py(), f.as_py()) for batch in batches for p, f in zip(batch["piece"], batch["file"], strict=True))
        for fields, block in _whole_records(cut):
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            yield (
                fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
                fields.get("warc-refers-to"), number and int(number), fields.get("warc-segment-origin-id"), total and int(total), block,
            )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(rows(batches), _RECORD)

    return pieces.mapInArrow(parse, _RECORD)


def _unchunked(body: bytes) -> bytes:
    """Content sent in chunks: each has its length in hexadecimal on a line before it, the last one is empty."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        at = line + 2 + size + 2
        if body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk does not have its declared length")
        out.append(body[line + 2 : at - 2])


def _payload(block: bytes) -> tuple[int, bytes]:
    """The declared length of an HTTP message's payload, and the payload itself."""
    head, _, body = block.partition(_END)
    fields = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:])
    if fields.get(b"transfer-encoding", b"").strip() == b"chunked":
        body = _unchunked(body)
    return int(fields.get(b"content-length", len(body))), body


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every archived page of the WARC files under ``path``.

    Returns ``record_id``, ``record_type`` (response or revisit), ``uri``,
    ``refers_to``, ``payload_digest`` (SHA-256 in hexadecimal),
    ``payload_bytes`` and ``payload``, which is null for revisits, and for all
    rows without ``payloads``. Other kinds of records are passed over. Missing
    segments, a wrong total length, broken chunks and a payload that doesn't
    have its digest fail the job.
    """
    records = read_records(spark, path).filter(F.col("record_type").isin("response", "revisit", "continuation"))
    about = ["record_id", "record_type", "uri", "payload_digest", "refers_to"]
    whole = records.filter("segment is null").select(*about, F.array("block").alias("blocks"), F.lit(None).cast("long").alias("total_bytes"), F.lit(1).alias("copies"))
    # Equal rows of a table give equal records, so segments are counted before they are put together.
    segments = (
        records.filter("segment is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("page"), "segment")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"), *(F.first(c).alias(c) for c in [*about, "total_bytes", "block"]))
    )
    joined = segments.groupBy("page").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_bytes").alias("total_bytes"), F.max("copies").alias("copies"), F.max("segment").alias("n"),
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about),
    )
    complete = (F.size("parts") == F.col("n")) & F.col("total_bytes").isNotNull() & F.col("record_id").isNotNull()
    blocks = F.when(complete, F.col("parts.block")).otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "page")))
    joined = joined.select(*about, blocks.alias("blocks"), "total_bytes", "copies")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = b"".join(row["blocks"])
            if row["total_bytes"] not in (None, len(block)):
                raise ValueError(f"{row['record_id']} has {len(block)} bytes instead of {row['total_bytes']}")
            size, payload = _payload(block)
            digest = (row["payload_digest"] or "").removeprefix("sha256:")
            stored = row["record_type"] == "response"
            if stored and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"the payload of {row['record_id']} does not have its digest")
            kept = payload if stored and payloads else None
            yield row["record_id"], row["record_type"], row["uri"], row["refers_to"], digest, size, kept, row["copies"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(rows(batches), _PAGE)

    pages = whole.unionByName(joined).mapInArrow(decode, _PAGE)
    return pages.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")


def page_id(record_id: Column) -> Column:
    """The id of the page that a record written here belongs to."""
    return F.split_part(record_id, F.lit(":"), F.lit(3)).try_cast("long")
