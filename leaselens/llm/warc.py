"""Write crawled pages as seekable WARC archives and read them back.

An archive is one run of records, cut into Zstandard frames of equal plain size
that can each be read alone.  Small records share a frame and are compressed
together; long ones go on in the next.  A seek table closes each archive: a
skippable frame that lists the compressed and plain size of every frame.  The
manifest maps a record to its archive, the frame where it begins and the offset
in that frame, so one record can be read without the rest.  Pages with a payload that an
earlier record already holds are written as revisits without it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.config import new_output_dir
from leaselens.llm.common import read, stored

ARCHIVE_BYTES = 64 * 2 ** 20
FRAME_BYTES = 2 ** 18
LEVEL = 3
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
MANIFEST = ("page_id long, archive string, frame long, offset_in_frame long, archive_offset long, "
            "record_type string, refers_to long")
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record; control characters and spaces of the address are percent-encoded."""
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{payload_digest}"]
    if refers_to is None:
        body = HTTP % len(payload) + payload
    else:
        body = b""
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    text = "WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n"
    return text.encode("utf-8", "surrogatepass") + body + b"\r\n\r\n"


def fields_of(head: bytes) -> dict[str, str]:
    """The named fields of a record's head."""
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])


def records_in(frames: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields and the payload of one record after the other; holds one record and one frame."""
    data, at = bytearray(), 0
    for frame in frames:
        del data[:at]
        at = 0
        data += frame
        while (end := data.find(b"\r\n\r\n", at)) >= 0:
            fields = fields_of(bytes(data[at:end]))
            stop = end + 4 + int(fields["Content-Length"])
            if len(data) < stop + 4:
                break
            yield fields, bytes(data[end + 4:stop]).partition(b"\r\n\r\n")[2]
            at = stop + 4
    if at < len(data):
        raise ValueError("the archive ends within a record")


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and plain size of every frame, then their number."""
    entries = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


def read_seek_table(file, size: int) -> list[tuple[int, int, int]]:
    """(start, compressed size, plain size) of every frame, from the end of an open archive."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the archive has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes, start, out = file.read(8 * count), 0, []
    for packed, plain in struct.iter_unpack("<II", sizes):
        out.append((start, packed, plain))
        start += packed
    return out


def plain_frames(file, table: list[tuple[int, int, int]]) -> Iterator[bytes]:
    """The plain text of these frames of an open archive."""
    unpack = zstandard.ZstdDecompressor()
    for start, packed, plain in table:
        file.seek(start)
        yield unpack.decompress(file.read(packed), max_output_size=plain)


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id and refers_to of the pages whose payload a smaller page_id already has."""
    keyed = pages.select("page_id", F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("sha"),
                         F.octet_length(F.coalesce("html", F.lit(""))).alias("bytes")).where(F.col("bytes") >= min_bytes)
    keyed = stored(keyed, "page_payloads")
    first = (keyed.groupBy("sha").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("sha").alias("first_sha"), "refers_to"))
    return (keyed.join(first, F.col("sha") == F.col("first_sha")).where("page_id <> refers_to")
            .groupBy("page_id").agg(F.min("refers_to").alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, *, min_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` and return the manifest.

    ``folder`` must be new and open to every executor.  An archive is closed once
    it holds ``archive_bytes``, a frame at ``frame_bytes`` of plain text.  Each attempt of a task writes under names of its
    own and the manifest lists only what completed tasks wrote, so a lost
    executor leaves nothing that is read.
    """
    known = revisits(pages, min_bytes).select(F.col("page_id").alias("r_page"), "refers_to")
    rows = (pages.select("page_id", "url", "html").join(known, F.col("page_id") == F.col("r_page"), "left")
            .select("page_id", "url", "html", "refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        squeeze, out, frames, written, listed, name = zstandard.ZstdCompressor(level=LEVEL), None, [], 0, [], ""
        waiting = bytearray()

        def write_frames(least: int) -> int:
            """Write what waits in frames while there are ``least`` bytes; returns their compressed size."""
            at = size = 0
            while len(waiting) - at >= least:
                plain = bytes(waiting[at:at + frame_bytes])
                frame = squeeze.compress(plain)
                out.write(frame)
                frames.append((len(frame), len(plain)))
                at, size = at + len(plain), size + len(frame)
            del waiting[:at]
            return size

        def close() -> Iterator[pd.DataFrame]:
            write_frames(1)
            out.write(seek_table(frames))
            out.close()
            yield pd.DataFrame(listed, columns=[c.split()[0] for c in MANIFEST.split(", ")])

        for batch in batches:
            refers = batch["refers_to"]
            for page_id, url, html, first in zip(batch["page_id"], batch["url"], batch["html"],
                                                 refers.astype(object).where(refers.notna(), None), strict=True):
                payload = (html or "").encode("utf-8", "surrogatepass")
                first = None if first is None else int(first)
                data = record(page_id, url, payload, digest(payload), first)
                if out is None:
                    name, frames, written, listed = f"pages-{uuid.uuid4().hex}.warc.zst", [], 0, []
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                listed.append((page_id, name, len(frames), len(waiting), written,
                               "response" if first is None else "revisit", first))
                waiting += data
                written += write_frames(frame_bytes)
                if written >= archive_bytes:
                    yield from close()
                    out = None
        if out is not None:
            yield from close()

    return stored(rows.mapInPandas(write, MANIFEST), "warc_manifest")


def read_records(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """page_id, record_type, refers_to, payload_digest and payload_bytes, as the archives have them.

    Each task takes whole archives, finds frames by the seek table and reads
    them one after the other.  The digest of every stored payload is checked.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"]:
                path, out = f"{root}/{name}", []
                with store.open_input_file(path) as file:
                    for fields, payload in records_in(plain_frames(file, read_seek_table(file, file.size()))):
                        sha = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        kept = fields["WARC-Type"] == "response"
                        if kept and digest(payload) != sha:
                            raise ValueError(f"{name}: {fields['WARC-Record-ID']} is damaged")
                        number = lambda key: int(fields[key].rpartition(":")[2].rstrip(">")) if key in fields else None
                        out.append((number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"),
                                    sha, len(payload) if kept else None))
                yield pd.DataFrame(out, columns=["page_id", "record_type", "refers_to", "payload_digest",
                                                 "payload_bytes"]).astype({"refers_to": "Int64", "payload_bytes": "Int64"})

    # one row per archive; a number of partitions that is asked for is never merged, however short the names
    archives = manifest.where("frame = 0 and offset_in_frame = 0").select("archive")
    archives = archives.repartition(max(archives.count(), 1), "archive")
    return archives.mapInPandas(scan, "page_id long, record_type string, refers_to long, "
                                      "payload_digest string, payload_bytes long")


def read_record(folder: str, archive: str, archive_offset: int, offset_in_frame: int = 0) -> tuple[dict[str, str], bytes]:
    """Fetch a single record by the manifest's offsets, reading only the frames that hold it."""
    store, root = arrow_fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{archive}") as file:
        frames = plain_frames(file, [f for f in read_seek_table(file, file.size()) if f[0] >= archive_offset])
        data = bytearray(next(frames)[offset_in_frame:])
        while (end := data.find(b"\r\n\r\n")) < 0:
            data += next(frames)
        fields = fields_of(bytes(data[:end]))
        stop = end + 4 + int(fields["Content-Length"])
        while len(data) < stop:
            data += next(frames)
        return fields, bytes(data[end + 4:stop]).partition(b"\r\n\r\n")[2]


def round_trip(pages: DataFrame, folder: str, **options) -> DataFrame:
    """Archive ``pages``, read the archives back and resolve revisits.

    Null pages count as empty.  Rows without a page_id are left out, since a
    record needs an identifier; rows that repeat a page_id are records of
    their own.
    """
    spark = pages.sparkSession
    manifest = write_archives(pages.where("page_id is not null"), folder, **options)
    records = stored(read_records(spark, folder, manifest), "warc_records")
    sizes = (records.where("record_type = 'response'").groupBy(F.col("page_id").alias("s_page"))
             .agg(F.max("payload_bytes").alias("s_bytes")))
    return (records.join(sizes, F.coalesce("refers_to", "page_id") == F.col("s_page"), "left")
            .select("page_id", F.coalesce("payload_bytes", "s_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))


def full_address(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of the store that Spark would write it to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", store.makeQualified(path).toString())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and report what they hold."""
    return round_trip(read(spark, tables_dir, "pages"), full_address(spark, new_output_dir(spark, "warc")))
