"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip members, one for each record. A payload that several pages share is
stored once; the others refer to it. The index lists all captures by URL key (host names
reversed, so that a site's pages stand together), in compressed blocks. Each index file ends
with a directory of its blocks' first keys; a second, small directory has each file's first
key. A lookup bisects both and reads only the blocks and records that it needs.

Files are written and read by the tasks, through the file system that the folder's address
names. They carry unique names, so a repeated task can't damage what another has written.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_dir

LINES_PER_BLOCK = 500
CAPTURE = "key string, page_id bigint, file string, start bigint, size bigint"


def url_key(url: str | None) -> str:
    """A URL's sort key: the host's labels from last to first, then port, path and query."""
    rest = (url or "").split("#", 1)[0].split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    name, colon, port = host.rpartition("@")[2].partition(":")
    return ",".join(reversed(name.lower().split("."))) + colon + port + ")" + slash + path


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(page: dict) -> bytes:
    kind = "revisit" if page["refers_to"] is not None else "response"
    payload = b"" if kind == "revisit" else page["payload"]
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Target-URI: {' '.join((page['url'] or '').split())}", f"WARC-Payload-Digest: sha1:{page['digest']}", f"X-Payload-Length: {page['size']}",
    ]
    if kind == "revisit":
        head.append(f"WARC-Refers-To: <urn:page:{page['refers_to']}>")
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])]


def write_archives(pages: DataFrame, folder: str, least_shared: int = 1000) -> DataFrame:
    """Write one record for each page (``page_id``, ``url``, ``html``) and return the captures.

    Of equal payloads of at least ``least_shared`` bytes the one with the largest id is stored
    and the others revisit it. A null page is an empty payload.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumns({"digest": F.sha1("payload"), "size": F.length("payload").cast("bigint")})
    stored = full.filter(F.col("size") >= least_shared).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1")
    # only keys are joined on the digest; it may be the same in very many pages
    again = full.select("page_id", "digest").join(stored, "digest").filter("page_id != stored").select("page_id", F.col("stored").alias("refers_to"))
    records = full.join(again, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        name, start, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                member = _gzip(_record(page))
                out.write(member)
                rows.append({"key": url_key(page["url"]), "page_id": page["page_id"], "file": name, "start": start, "size": len(member)})
                start += len(member)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)
        if out is not None:
            out.close()

    return records.mapInArrow(write, CAPTURE).checkpoint()


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted captures as index files; returns each file's first key and name, in order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        name, blocks, start, held, out = f"{uuid.uuid4().hex}.idx", [], 0, [], None

        def flush() -> int:
            data = zlib.compress("\n".join(json.dumps(line) for line in held).encode(), 1)
            out.write(data)
            blocks.append((held[0][0], start, len(data)))
            held.clear()
            return start + len(data)

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                held.append(line)
                if len(held) == LINES_PER_BLOCK:
                    start = flush()
        if out is not None:
            start = flush() if held else start
            directory = zlib.compress(json.dumps(blocks).encode())
            out.write(directory + len(directory).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_pylist([{"first": blocks[0][0], "file": name}])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return sorted((r["first"], r["file"]) for r in ordered.mapInArrow(write, "first string, file string").collect())


def find_captures(urls: DataFrame, folder: str, files: list[tuple[str, str]]) -> DataFrame:
    """All captures of the URLs in column ``url``, by bisection in the index. Repeated URLs count once."""
    keys = [first for first, _ in files]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                key = url_key(url)
                # captures of one key may run over several files
                rows += [{"file": files[i][1], "key": key} for i in range(max(bisect_left(keys, key) - 1, 0), bisect_right(keys, key))]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        rows = ((f, k) for b in batches for f, k in zip(b.column("file").to_pylist(), b.column("key").to_pylist(), strict=True))
        for name, wanted in groupby(rows, key=lambda r: r[0]):
            with system.open_input_file(f"{path}/{name}") as file:
                end = file.size() - 8
                size = int.from_bytes(file.read_at(8, end), "little")
                blocks = json.loads(zlib.decompress(file.read_at(size, end - size)))
                firsts, at, lines, starts = [b[0] for b in blocks], -1, [], []
                for _, key in wanted:
                    found = []
                    for i in range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key)):
                        if i != at:
                            lines = [json.loads(x) for x in zlib.decompress(file.read_at(blocks[i][2], blocks[i][1])).split(b"\n")]
                            starts, at = [x[0] for x in lines], i
                        found += lines[bisect_left(starts, key) : bisect_right(starts, key)]
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                            names=["key", "page_id", "file", "start", "size"],
                        )

    routed = urls.select("url").mapInArrow(route, "file string, key string").distinct()
    return routed.repartition("file").sortWithinPartitions("file", "key").mapInArrow(look_up, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the captured records by their ranges: ids, type, and size and SHA-1 of the payload.

    The payload of a stored record is measured as it was read; a revisit states that of the
    record it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        file, opened = None, None
        for batch in batches:
            rows = []
            for name, start, size in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "size")), strict=True):
                if name != opened:
                    file, opened = system.open_input_file(f"{path}/{name}"), name
                fields, payload = parse_record(file.read_at(size, start))
                stored = fields["WARC-Type"] == "response"
                number = [fields.get(f, "")[10:-1] for f in ("WARC-Record-ID", "WARC-Refers-To")]
                rows.append({
                    "page_id": int(number[0]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                    "refers_to": int(number[1]) if number[1] else None, "payload_bytes": len(payload) if stored else int(fields["X-Payload-Length"]),
                    "payload_digest": hashlib.sha1(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                })
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    near = captures.repartition("file").sortWithinPartitions("file", "start")
    return near.mapInArrow(read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string")
