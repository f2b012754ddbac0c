r"""Convert legacy ARC archives to WARC, and read WARC archives back.

An ARC file starts with a ``filedesc://`` record whose body names the version
and the fields of the header lines. Each record is one such line and then as
many bytes as it declares. Version 1 lines have five fields, version 2 lines
ten. The converter makes up what ARC lacks: record ids, ISO timestamps, record
types and digests. Of records with equal payloads, one stays a ``response``;
the others become ``revisit`` records that point to it and leave the payload out.

A record counts only if another one, or the end, follows where its length says.
Else the bytes up to the next header line become a record of type ``damaged``,
which WARC readers ignore, so one wrong length costs one page and loses no bytes.

Each record is compressed on its own, as indexes of WARC files expect, and written
by Spark's text writer, so archives go to any storage that Spark writes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.sources.sinks import land

ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: A header line of each version. A url may hold blanks, so the other fields count from the right.
ARC_HEADER = {version: re.compile(rb"^(\S[^\r\n]*) (\S+) (\d{1,14})" + rb" (\S+)" * (len(names) - 4) + rb" (\d+)\r?\n", re.M)
              for version, names in ARC_FIELDS.items()}
CRLF = "\r\n"
ARC_RECORD = ("record_id string, record_type string, uri string, ip string, date string, http string, payload binary, "
              "digest string")
WARC_RECORD = ("record_id string, record_type string, uri string, date string, refers_to string, digest string, "
               "http string, payload binary")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(date: str) -> str:
    """WARC form of an ARC date ``YYYYMMDDhhmmss``. Missing digits are those of the earliest time, from 1970 on."""
    given = date[:14] if date.isdigit() else ""
    d = given + "19700101000000"[len(given):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def _http_parts(content: bytes) -> tuple[str | None, bytes]:
    """HTTP headers and payload of a record's content; no headers for other protocols."""
    if not content.startswith(b"HTTP/"):
        return None, content
    gap = re.search(rb"\r?\n\r?\n", content)
    head, payload = (content[:gap.start()], content[gap.end():]) if gap else (content, b"")
    return head.decode("latin-1"), payload


def arc_records(name: str, archive: bytes) -> Iterator[tuple]:
    """The records of one ARC file as ``ARC_RECORD`` rows; what can't be read is in rows of type ``damaged``."""
    version, at = 1, _after_breaks(archive, 0)
    while at < len(archive):
        first = archive.startswith(b"filedesc://", at)
        if first:
            version = 2 if ARC_HEADER[2].match(archive, at) else 1
        header = ARC_HEADER[version].match(archive, at)
        start = header.end() if header else at
        stop = start + int(header[header.lastindex]) if header else at
        # one line break parts records; the version block may end with it, or with more
        following = _after_breaks(archive, stop) if first else stop + archive.startswith(b"\n", stop)
        identity = uuid.UUID(bytes=hashlib.sha1(f"{name} {at} ".encode() + archive[at:start]).digest()[:16], version=5)
        if header and (following == len(archive) or (first or following > stop) and ARC_HEADER[version].match(archive, following)):
            named = dict(zip(ARC_FIELDS[version], (field.decode(errors="replace") for field in header.groups())))
            http, payload = (None, _about(name, archive[start:stop])) if first else _http_parts(archive[start:stop])
            kind = "warcinfo" if first else "resource" if http is None else "response"
            uri, ip, date = named["url"], named["ip"], named["date"]
        else:
            found = ARC_HEADER[version].search(archive, max(start, at + 1))
            following = found.start() if found else len(archive)
            kind, http, payload = "damaged", None, archive[at:following]
            uri, ip, date = f"{name}#{at}", "", ""
        yield f"urn:uuid:{identity}", kind, uri, ip, iso_date(date), http, payload, digest(payload)
        at = following


def _after_breaks(archive: bytes, at: int) -> int:
    """Where the line breaks at ``at`` end."""
    while archive[at:at + 1] in (b"\r", b"\n"):
        at += 1
    return at


def _about(name: str, block: bytes) -> bytes:
    """The fields of a ``warcinfo`` record, the lines of the ARC version block among them."""
    lines = [f"arc-version-block: {line}" for line in block.decode(errors="replace").splitlines() if line.strip()]
    return "".join(line + CRLF for line in ["format: WARC File Format 1.1", f"description: converted from {name}", *lines]).encode()


def read_arc(archives: DataFrame) -> DataFrame:
    """``ARC_RECORD`` rows from rows (path, content); null and empty contents have none."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ARC_RECORD.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(list(arc_records(path or "", bytes(content or b""))), columns=names)

    return archives.select("path", "content").mapInPandas(parse, ARC_RECORD)


def http_header(http: Column, name: str) -> Column:
    """Value of the header ``name``, null if absent."""
    found = F.regexp_extract(http, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1)
    return F.when(found != "", found)


def mark_revisits(records: DataFrame, precedence: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``refers_to``: null for the first of equal payloads, its record id for the others.

    ``precedence`` says which comes first (default: date, then record id).
    Payloads under ``least_bytes`` and records that are no responses don't take part.
    """
    part = (F.col("record_type") == "response") & (F.length("payload") >= least_bytes)
    order = F.struct((precedence if precedence is not None else F.col("date")).alias("first"), "record_id")
    index = land(records.where(part).select("digest", order.alias("order")), "arc-index")
    firsts = index.groupBy("digest").agg(F.min("order")["record_id"].alias("original"), F.count(F.lit(1)).alias("n"))
    repeated = land(firsts.where("n > 1").select(F.col("digest").alias("of"), "original"), "arc-repeated")
    joined = records.join(repeated, (F.col("digest") == F.col("of")) & part, "left")
    return joined.withColumn("refers_to", F.when(F.col("original") != F.col("record_id"), F.col("original"))).drop("of", "original")


def warc_bytes(records: DataFrame) -> Column:
    """Each record's WARC form."""
    revisit = F.col("refers_to").isNotNull()
    http = F.when(F.col("http").isNull(), F.lit("")).otherwise(F.concat("http", F.lit(CRLF * 2)))
    payload = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    block = F.encode(http, "iso-8859-1").cast("string")
    kind = F.when(F.col("record_type") == "response", "application/http; msgtype=response").when(
        F.col("record_type") == "warcinfo", "application/warc-fields").otherwise("application/octet-stream")

    about = F.col("record_type") == "warcinfo"

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.col(value) if isinstance(value, str) else value, F.lit(CRLF))

    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("record_type"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), line("WARC-Date", "date"),
        F.when(about, line("WARC-Block-Digest", F.concat(F.lit("sha1:"), "digest"))).otherwise(
            F.concat(line("WARC-Target-URI", "uri"), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")))),
        F.coalesce(line("WARC-IP-Address", F.when((F.col("ip") != "") & ~about, F.col("ip"))), F.lit("")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", kind), line("Content-Length", (F.octet_length(block) + F.octet_length(payload)).cast("string")),
        F.lit(CRLF), block, payload, F.lit(CRLF * 2)).cast("binary")


def _compressed(records: pd.Series) -> pd.Series:
    """Each record as a gzip member without its last byte, a zero, which the text writer puts after each row.

    That byte is the highest of the record's size. From 16 MiB on it isn't zero, and an empty member follows.
    """
    members = records.map(lambda record: gzip.compress(record, 6, mtime=0))
    return members.map(lambda member: (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])


def write_warc(records: DataFrame, path: str) -> str:
    """Write the records as gzipped WARC archives into the new folder ``path``; returns ``path``.

    Spark names the files ``part-*.txt``; rename them to ``*.warc.gz`` for tools that go by names.
    """
    packed = F.pandas_udf(_compressed, "binary")(warc_bytes(records)).cast("string").alias("value")
    records.select(packed).write.option("lineSep", "\0").text(path)
    return path


def warc_records(archive: bytes) -> Iterator[tuple]:
    """The records of one gzipped WARC file as ``WARC_RECORD`` rows. Fails if a payload doesn't match its digest."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while stream.readline():  # the version line
            lines = iter(lambda: stream.readline().decode().removesuffix(CRLF), "")
            named = dict(line.split(": ", 1) for line in lines)
            http, payload = _http_parts(stream.read(int(named["Content-Length"])))
            stream.read(2 * len(CRLF))
            refers = named.get("WARC-Refers-To")
            declared = (named.get("WARC-Payload-Digest") or named["WARC-Block-Digest"]).removeprefix("sha1:")
            if refers is None and digest(payload) != declared:
                raise ValueError(f"damaged record {named['WARC-Record-ID']}")
            yield (named["WARC-Record-ID"].strip("<>"), named["WARC-Type"], named.get("WARC-Target-URI"), named["WARC-Date"],
                   refers and refers.strip("<>"), declared, http, payload)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``WARC_RECORD`` rows from the gzipped archives under ``path``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in WARC_RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in warc_records(bytes(content)):
                    rows.append(record)
                    size += len(record[-1])
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "{part-*,*.gz}").load(path)
    return files.select("content").mapInPandas(parse, WARC_RECORD)
