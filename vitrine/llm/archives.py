"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC archive starts with a version block whose second line names the fields of every
record's header line (five in version 1, ten in version 2).  A header's last field declares how many
bytes follow.  The converter synthesises what WARC has and ARC lacks: record identifiers,
timestamps with separators, record types and digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tasks import map_batches
from vitrine.session import cut_lineage

#: Field names of both ARC versions, for archives whose version block names none.
VERSION_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length".split(),
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length".split(),
}
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one written archive, at most.
RECORDS_PER_FILE = 2_000


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response, its blank line included, and the payload; other blocks have no head."""
    if block.startswith(b"HTTP/") and (found := re.search(rb"\r?\n\r?\n", block)):
        return block[: found.end()], block[found.end() :]
    return b"", block


def header_fields(line: str, names: list[str]) -> dict[str, str] | None:
    """Values of a header line by field name.  Content types may hold spaces, other fields may not."""
    values = line.split(" ")
    spare = len(values) - len(names)
    if spare < 0 or not values[-1].isdigit():
        return None
    kind = names.index("Content-type") if "Content-type" in names else 0
    values[kind : kind + spare + 1] = [" ".join(values[kind : kind + spare + 1])]
    return dict(zip(names, values))


def arc_records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """``position, version, fields, block`` of every record after the version block.

    A header that does not parse or declares more bytes than are left ends the archive; the rest
    comes as one record of version 0."""
    content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at, version, names = 0, 1, VERSION_FIELDS[1]
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        stop = content.find(b"\n", at)
        line = content[at : stop if stop >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        first = line.startswith("filedesc://")
        fields = header_fields(line, VERSION_FIELDS[1] if first and len(line.split(" ")) < 10 else VERSION_FIELDS[2] if first else names)
        if fields is None or stop < 0 or stop + 1 + int(fields["Archive-length"]) > len(content):
            yield at, 0, {}, content[at:]
            return
        block = content[stop + 1 : stop + 1 + int(fields["Archive-length"])]
        if first:
            lines = block.decode("utf-8", "replace").splitlines()
            version = int(lines[0][0]) if lines and lines[0][:1].isdigit() else 1
            names = lines[1].split() if len(lines) > 1 and lines[1].strip() else VERSION_FIELDS.get(version, VERSION_FIELDS[1])
        else:
            yield at, version, fields, block
        at = stop + 1 + len(block)


def parse_arc(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives`` (``path, content``, as Spark's ``binaryFile`` source reads them).

    A null or empty archive has no records.  What follows a damaged header comes as one row with
    ``version`` 0, which :func:`to_warc` leaves out."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = []
            for position, version, fields, block in arc_records(content.as_py() or b""):
                head, payload = split_http(block)
                rows.append(
                    (path, position, version, fields.get("URL"), fields.get("IP-address"), fields.get("Archive-date"), fields.get("Content-type"))
                    + (head, payload, len(payload), digest(payload), digest(block))
                )
                if len(rows) == 200:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = "path position version url ip archived_at content_type head payload payload_bytes payload_digest block_digest".split()
    text, number, data = pa.string(), pa.int64(), pa.binary()
    kinds = [text, number, pa.int32(), text, text, text, text, data, data, number, text, text]
    schema = (
        "path string, position long, version int, url string, ip string, archived_at string, content_type string, "
        "head binary, payload binary, payload_bytes long, payload_digest string, block_digest string"
    )
    return map_batches(archives.select("path", "content"), run, schema)


def head_field(name: str) -> Column:
    """The value of an HTTP header field in a record's ``head``; null where it has none."""
    value = F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def _identifier() -> Column:
    """A UUID made from what a record is, so that converting again gives the same."""
    h = F.md5(F.concat_ws(" ", "url", "archived_at", "block_digest", F.col("sequence").cast("string")))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("5"), F.substring(h, 14, 3)), F.concat(F.lit("8"), F.substring(h, 18, 3))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts, F.substring(h, 21, 12)), F.lit(">"))


def to_warc(records: DataFrame, sequence: Column, least_bytes: int = 0) -> DataFrame:
    """``records`` (from :func:`parse_arc`) as WARC records: ``type``, ``record_id``, ``refers_to`` and the
    full text of each ``record``.

    Of records whose payloads are equal and hold ``least_bytes`` or more, the one with the greatest
    ``sequence`` is the response and the others revisit it (ties: the greater record identifier).
    Only digests and identifiers are grouped; payloads stay in place unless very many repeat."""
    named = records.where("version > 0").withColumn("sequence", sequence).withColumn("record_id", _identifier())
    repeated = (
        named.where(F.col("payload_bytes") >= least_bytes)
        .groupBy(F.col("payload_digest").alias("repeated_digest"))
        .agg(F.max(F.struct("sequence", "record_id")).alias("latest"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("repeated_digest", F.col("latest.record_id").alias("response_id"))
    )
    joined = named.join(cut_lineage(repeated, "repeated"), F.col("payload_digest") == F.col("repeated_digest"), "left")
    revisit = (F.col("payload_bytes") >= least_bytes) & (F.col("response_id") != F.col("record_id"))
    http = F.octet_length("head") > 0
    typed = joined.withColumn("refers_to", F.when(revisit, F.col("response_id"))).withColumn(
        "type", F.when(F.col("refers_to").isNotNull(), "revisit").when(http, "response").otherwise("resource")
    )
    day = F.rpad(F.regexp_replace(F.coalesce("archived_at", F.lit("")), r"\D", ""), 14, "0")
    known = F.when(F.col("archived_at").rlike(r"^\d{8,}$"), day).otherwise("19700101000000")
    block = F.when(F.col("refers_to").isNotNull(), F.col("head")).otherwise(F.concat("head", "payload"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = [
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("type")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.regexp_replace(known, r"^(....)(..)(..)(..)(..)(..).*", "$1-$2-$3T$4:$5:$6Z")),
        F.coalesce(field("WARC-Target-URI", F.col("url")), F.lit("")),
        F.coalesce(field("WARC-IP-Address", F.col("ip")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(F.col("refers_to").isNull(), field("WARC-Block-Digest", F.concat(F.lit("sha1:"), "block_digest"))).otherwise(""),
        F.coalesce(F.concat(field("WARC-Refers-To", F.col("refers_to")), field("WARC-Profile", F.lit(PROFILE))), F.lit("")),
        field("Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    ]
    return typed.select("type", "record_id", "refers_to", F.concat(*header, block.cast("string")).alias("record"))


def write_warc(warc: DataFrame, path: str) -> None:
    """Write the ``record`` column as gzipped WARC archives in the new folder ``path``.

    Spark's text writer puts bytes as they are, and the blank lines that end a WARC record are its line end."""
    writer = warc.select("record").write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        stop = content.index(b"\r\n\r\n", at)
        lines = content[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        begin = stop + 4
        at = begin + int(fields["content-length"])
        yield fields, content[begin:at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC archives in a folder.

    Length and digest of a payload are those of the bytes read, for a revisit those its record states."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for content in batch.column("content"):
            rows = []
            for fields, block in warc_records(content.as_py()):
                head, payload = split_http(block)
                revisit = fields["warc-type"] == "revisit"
                size = int(fields.get("payload-length", 0)) if revisit else len(payload)
                value = fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload)
                rows.append(
                    (fields["warc-type"], fields["warc-record-id"], fields.get("warc-refers-to"), fields.get("warc-target-uri"))
                    + (fields["warc-date"], head, None if revisit else payload, size, value)
                )
                if len(rows) == 200:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = "type record_id refers_to url date head payload payload_bytes payload_digest".split()
    kinds = [pa.string()] * 5 + [pa.binary(), pa.binary(), pa.int64(), pa.string()]
    schema = (
        "type string, record_id string, refers_to string, url string, date string, head binary, payload binary, "
        "payload_bytes long, payload_digest string"
    )
    return map_batches(spark.read.format("binaryFile").load(path).select("content"), run, schema)
