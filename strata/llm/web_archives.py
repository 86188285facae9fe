"""WARC records in ZIP packages, written by many tasks and read by range without extraction.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and
``indexes/index.cdxj`` (a line per record with its place), both stored uncompressed, so a
record's bytes lie at a known place in the package. The reader parses the central
directory, ZIP64 fields included, and asks the store only for the ranges it needs.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import materialize, new_folder, small_side

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of neighbouring records that one read fetches.
RANGE_BYTES = 4 << 20
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member: a response, or a revisit record with the response's headers alone.

    A page without an id gets a random UUID as the record's id.
    """
    name = uuid.uuid4().urn if page_id is None else f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = "".join((url or "about:blank").splitlines())
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_IDENTICAL}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_warc_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the payload of one uncompressed record. Names are in lower case."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, {k.lower(): v for k, _, v in (x.partition(": ") for x in http.decode("latin-1").split("\r\n")[1:])}, payload


def _page(name: str) -> int | None:
    """The page's id in a record's id, or null if that is a UUID."""
    return int(name.removeprefix("<urn:page:").removesuffix(">")) if name.startswith("<urn:page:") else None


def zip_members(read: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """Name -> (first byte, length) of each stored member; ``read(at, n)`` fetches a range."""
    tail_at = max(0, size - (1 << 16) - 22)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        where = struct.unpack_from("<Q", tail, locator + 8)[0]
        count, length, at = struct.unpack_from("<QQQ", read(where, 56), 32)
    directory, place, found = read(at, length), 0, {}
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment = struct.unpack_from("<10xH8xII3H", directory, place)
        header = struct.unpack_from("<I", directory, place + 42)[0]
        name = directory[place + 46 : place + 46 + n_name].decode()
        extra = directory[place + 46 + n_name : place + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that are full in the directory, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            names = struct.unpack_from("<HH", read(header, 30), 26)
            found[name] = (header + 30 + sum(names), packed)
        place += 46 + n_name + n_extra + n_comment
    return found


class _Sink:
    """A stream that can only be appended to, as object stores offer."""

    def __init__(self, out):
        self.write, self.flush = out.write, out.flush


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html, refers_to) rows as one package per task; returns their paths.

    Packages have names of their own, so a task that runs again leaves its first try unlisted.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, index, at = f"pages-{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(_Sink(out), "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        raw = warc_record(page_id, url, (html or "").encode(), refers_to)
                        member.write(raw)
                        index.append(json.dumps({"id": page_id, "offset": at, "length": len(raw)}))
                        at += len(raw)
            package.writestr(INDEX, "\n".join(index))
        if index:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

    return materialize(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string"), "packages")


def read_packages(packages: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every record of the listed packages: page_id, payload_bytes, payload_digest, record_type, refers_to.

    The indexes are read first and cut into ranges of neighbouring records; the ranges are
    then dealt to all tasks, however few or large the packages are.
    """

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, local = fs.FileSystem.from_uri(path)
                with system.open_input_file(local) as f:
                    members = zip_members(lambda at, n, f=f: f.read_at(n, at), f.size())
                    (base, _), (at, n) = members[RECORDS], members[INDEX]
                    lines = [json.loads(x) for x in f.read_at(n, at).splitlines()]
                cuts = {}
                for x in lines:
                    first, total = cuts.get(x["offset"] // RANGE_BYTES, (x["offset"], 0))
                    cuts[x["offset"] // RANGE_BYTES] = first, total + x["length"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(cuts), pa.string()), pa.array([base + a for a, _ in cuts.values()], pa.int64()),
                     pa.array([n for _, n in cuts.values()], pa.int64())], names=["path", "at", "bytes"],
                )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for path, at, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, local = fs.FileSystem.from_uri(path)
                with system.open_input_file(local) as f:
                    raw = f.read_at(n, at)
                rows = []
                while raw:
                    member = zlib.decompressobj(wbits=31)
                    fields, http, payload = parse_warc_record(member.decompress(raw))
                    raw = member.unused_data
                    whole = fields["warc-type"] == "response"
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if whole and digest != payload_digest(payload):
                        raise ValueError(f"{path}: the payload of {fields['warc-record-id']} is damaged")
                    rows.append({
                        "page_id": _page(fields["warc-record-id"]), "payload_bytes": int(http["content-length"]), "payload_digest": digest,
                        "record_type": fields["warc-type"], "refers_to": None if whole else _page(fields["warc-refers-to"]),
                    } | ({"payload": payload if whole else None} if with_payload else {}))
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * with_payload
                ))

    parts = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = packages.repartition(parts, "path").mapInArrow(plan, "path string, at bigint, bytes bigint")
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return ranges.repartition(parts, "path", "at").mapInArrow(read, schema + ", payload binary" * with_payload)


def archive_pages(
    pages: DataFrame, folder: str | None = None, least_bytes: int = 0,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """Write all pages to packages and read them back: one row per page, see ``read_packages``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id
    is stored and the others are revisit records. A null html is an empty payload. Rows
    without an id are stored whole and come back without one; rows that share an id and a
    payload are all stored alike. Without a ``folder``, a scratch folder holds the packages.
    """
    rows = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"),
    )
    keys = rows.select("page_id", F.sha1(F.encode("html", "utf-8")).alias("digest"), F.octet_length("html").alias("bytes"))
    keys = materialize(keys.where(F.col("bytes") >= least_bytes).drop("bytes"), "payload-keys")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    revisits = materialize(
        keys.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits"
    )
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "utf-8"))).join(small_side(revisits), ["page_id", "digest"], "left")
    return read_packages(write_packages(rows, folder or new_folder(pages.sparkSession, "packages")))
