"""Web archives: pages as WARC records in ZIP packages, read back record by record.

A package holds two members, both stored as they are: ``archive/data.warc.gz``, in which every record is a
gzip member of its own, and ``indexes/index.cdxj`` with a line for each record that tells where it
lies. A reader finds both through the package's directory, and then fetches the bytes of the records it wants
and no others, from any storage that gives ranges of a file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobintel.llm.common import map_batches, staged

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Payloads of at least this many bytes are stored once; further records refer to the first.
LEAST_REPEATED = 1000
# A package is closed at this size or number of records, so that its index fits in memory.
PACKAGE_BYTES, PACKAGE_RECORDS = 256 << 20, 200_000
# Neighbouring records are fetched together up to this many bytes.
FETCHED_BYTES = 4 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PACKAGES = "package string, records long, bytes long"
ENTRIES = "package string, offset long, length long, url string, record_id string, digest string"
RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def record_name(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def safe_url(url: str | None) -> str:
    """``url`` with white space and control characters percent-encoded, as a header line needs it."""
    return re.sub(r"[\x00-\x20\x7f\x85\u2028\u2029]", lambda found: quote(found[0]), url or "")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One record as a gzip member: a response, or without payload a revisit of ``refers_to``."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<{record_name(page_id)}>", "WARC-Date": date,
               "WARC-Target-URI": safe_url(url),
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
               "WARC-Refers-To": refers_to is not None and f"<{record_name(refers_to)}>",
               "WARC-Profile": refers_to is not None and SAME_PAYLOAD,
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    packer = zlib.compressobj(wbits=31)
    return (packer.compress(f"WARC/1.1\r\n{head}\r\n".encode()) + packer.compress(block)
            + packer.compress(b"\r\n\r\n") + packer.flush())


def write_package(folder: str, records: Iterator[tuple[str | None, str, str, bytes]],
                  date: str) -> tuple[str, int, int]:
    """Write records (URL, id, digest, gzip member) as one package; returns its path, their number and size.

    Each attempt of a task writes a file of its own name, so a lost or repeated attempt harms none.
    """
    system, root = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.wacz"
    lines, at = [], 0
    with system.open_output_stream(f"{root}/{name}") as file, zipfile.ZipFile(file, "w") as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for url, record_id, digest, record in records:
                archive.write(record)
                url = safe_url(url)
                entry = {"url": url, "id": record_id, "digest": digest, "offset": at, "length": len(record)}
                lines.append(f"{url} {date} {json.dumps(entry)}\n")
                at += len(record)
                if at >= PACKAGE_BYTES or len(lines) >= PACKAGE_RECORDS:
                    break
        package.writestr(INDEX, "".join(sorted(lines)))
    return f"{folder}/{name}", len(lines), at


def write_archives(pages: DataFrame, folder: str, least: int = LEAST_REPEATED) -> None:
    """Write every row of ``pages`` (``page_id, url, html``) as a record in packages below ``folder``.

    Of equal payloads of ``least`` bytes or more, the one with the largest ``page_id`` is stored and the others
    refer to it; rows that repeat this id are stored as well, and so are all if none has an id. A
    NULL ``html`` is an empty payload. An empty table gives an empty set of packages. The packages that
    belong to the set are listed in a table beside them.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    # Written first, so that its size is known: a small table is sent to the rows, and a large one met by
    # a shuffle in which Spark splits the rows of a payload that very many pages have.
    repeated = staged(rows.where(F.octet_length("payload") >= least).groupBy("digest")
                      .agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("rows"))
                      .where("rows > 1").drop("rows"), "repeated-payloads")
    revisit = ~F.col("kept_id").eqNullSafe(F.col("page_id"))
    typed = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(revisit, F.col("kept_id")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    packages = f"{folder}/packages"
    system, root = fs.FileSystem.from_uri(packages)
    system.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ((url, record_name(page_id), digest,
                    warc_record(page_id, url, payload, digest, refers_to, date))
                   for batch in batches
                   for page_id, url, payload, digest, refers_to in zip(*(map(as_python, batch.columns))))
        for first in records:
            written = write_package(packages, chain([first], records), date)
            yield pa.RecordBatch.from_pylist([dict(zip(("package", "records", "bytes"), written))])

    map_batches(typed, write, PACKAGES).write.parquet(f"{folder}/contents")


def as_python(column: pa.Array) -> Iterator:
    """Values of a column one by one, so that only one page at a time is copied."""
    return (value.as_py() for value in column)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the uncompressed members of a ZIP file lie: name, first byte and length.

    Reads the end of the file, its central directory and the short header of each such member. Sizes and
    places that do not fit the classic fields are taken from their ZIP64 counterparts.
    """
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail.startswith(b"PK\x06\x07", end - 20):
        wide = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", wide, 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        (signature, method, packed, plain, name_size, extra_size, comment_size,
         header) = struct.unpack_from("<4s6xH8xIIHHH8xI", directory, at)
        if signature != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, at = at + 46 + name_size, at + 46 + name_size + extra_size + comment_size
        stop = extra + extra_size
        while extra + 4 <= stop:
            kind, long = struct.unpack_from("<HH", directory, extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{long // 8}Q", directory, extra + 4))
                plain, packed, header = (next(wide) if value == 0xFFFFFFFF else value
                                         for value in (plain, packed, header))
            extra += 4 + long
        if method == 0:
            members[name] = header, packed
    return {name: (header + 30 + sum(struct.unpack_from("<HH", file.read_at(4, header + 26))), packed)
            for name, (header, packed) in members.items()}


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a set of packages with its place in its package, read from their indexes."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.column(0).to_pylist():
                system, path = fs.FileSystem.from_uri(package)
                with system.open_input_file(path) as file:
                    members = stored_members(file)
                    (data, _), (index, length) = members[ARCHIVE], members[INDEX]
                    lines = file.read_at(length, index).splitlines()
                for at in range(0, len(lines), 10_000):
                    found = [json.loads(line.split(b" ", 2)[2]) for line in lines[at:at + 10_000]]
                    yield pa.RecordBatch.from_pylist(
                        [{"package": package, "offset": data + entry["offset"], "length": entry["length"],
                          "url": entry["url"], "record_id": entry["id"], "digest": entry["digest"]}
                         for entry in found])

    listed = spark.read.schema(PACKAGES).parquet(f"{folder}/contents").select("package")
    # A task for each package, because few names stand for many records.
    return map_batches(listed.repartition(max(1, listed.count())), entries, ENTRIES)


def ranges(entries: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, list[int]]]:
    """Neighbouring records as one range each: package, first byte and the records' lengths."""
    package, start, lengths = None, 0, []
    for own, offset, length in entries:
        if lengths and (own != package or offset != start + sum(lengths) or sum(lengths) >= FETCHED_BYTES):
            yield package, start, lengths
            lengths = []
        if not lengths:
            package, start = own, offset
        lengths.append(length)
    if lengths:
        yield package, start, lengths


def parse_record(member: bytes) -> dict:
    """The fields of ``RECORDS`` from a record's gzip member. The payload must match its digest."""
    head, block = zlib.decompress(member, wbits=31).split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    answered = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    url, refers_to = headers.get("WARC-Target-URI"), headers.get("WARC-Refers-To")
    return {"record_id": headers["WARC-Record-ID"].strip("<>"), "record_type": headers["WARC-Type"],
            "url": url, "refers_to": refers_to and refers_to.strip("<>"),
            "payload_digest": digest, "payload_bytes": int(answered["Content-Length"]),
            "payload": None if revisit else payload}


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, a selection of what ``read_index`` gives.

    Only their bytes are read, by the task that read the package's index. ``payload_bytes`` and ``payload_digest`` are those of the whole payload also
    for a revisit, which holds no payload itself.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        entries = (entry for batch in batches for entry in zip(*(c.to_pylist() for c in batch.columns)))
        for package, start, lengths in ranges(entries):
            system, path = fs.FileSystem.from_uri(package)
            with system.open_input_file(path) as file:
                fetched, at, found = file.read_at(sum(lengths), start), 0, []
            for length in lengths:
                found.append(parse_record(fetched[at:at + length]))
                at += length
                if len(found) == 100 or at == len(fetched):
                    yield pa.RecordBatch.from_pylist(found, schema=schema)
                    found = []

    placed = index.sortWithinPartitions("package", "offset")
    return map_batches(placed.select("package", "offset", "length"), records, RECORDS)
