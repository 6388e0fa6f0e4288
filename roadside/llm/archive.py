"""Derive metadata and plain-text records from the responses of a web archive.

Every response gives two WARC 1.1 records: its metadata (title, language, links
and the headers it came with) and a conversion to plain text. Both refer to the
response by its identifier and keep its URI, date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.llm.html import read_page

LINE = "\r\n"
TITLE = re.compile(r"<title[^>]*>(.*?)</title>", re.IGNORECASE | re.DOTALL)
LANGUAGE = re.compile(r"""<html\s[^>]*?\blang\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
SCHEMA = (
    "source_id string, record_type string, record_id string, refers_to string, target_uri string, "
    "content_type string, content_length long, block_digest string, source_payload_digest string, record string"
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(source_id: str, kind: str) -> str:
    """The same identifier whenever the same record is derived again."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}').urn}>"


def one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def derived_records(
    source_id: str | None, uri: str | None, date: str | None, headers: str | None, payload: str | None,
    *archived_digest: str | None,
):
    """The metadata and the conversion record of one response; without an archived digest the payload's is computed."""
    source_id, page = one_line(source_id), payload or ""
    payload_digest = archived_digest[0] if archived_digest else digest(page.encode())
    # A response without an identifier is told apart by what it is.
    source = source_id or f"{one_line(uri)} {one_line(date)} {payload_digest}"
    text_blocks, links = read_page(page)
    fields = [("title", html.unescape(m[1])) for m in [TITLE.search(page)] if m]
    fields += [("language", m[1]) for m in [LANGUAGE.search(page)] if m]
    fields += [("source-header", line) for line in (headers or "").splitlines() if line.strip()]
    fields += [("outlink", link) for link in dict.fromkeys(links)]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {one_line(value)}{LINE}" for name, value in fields)),
        "conversion": ("text/plain; charset=UTF-8", "\n".join(block.text for block in text_blocks)),
    }
    for kind, (content_type, block) in blocks.items():
        content = block.encode()
        header = {
            "WARC-Type": kind, "WARC-Record-ID": record_uri(source, kind), "WARC-Refers-To": source_id,
            "WARC-Target-URI": one_line(uri), "WARC-Date": one_line(date),
            "WARC-Refers-To-Target-URI": one_line(uri), "WARC-Refers-To-Date": one_line(date),
            "WARC-Source-Payload-Digest": payload_digest, "WARC-Block-Digest": digest(content),
            "Content-Type": content_type, "Content-Length": str(len(content)),
        }
        lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in header.items() if value)]
        yield (
            source_id, kind, header["WARC-Record-ID"], source_id, one_line(uri), content_type, len(content),
            header["WARC-Block-Digest"], payload_digest, LINE.join(lines) + LINE * 2 + block,
        )


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows per response, each with the finished WARC record in `record`.

    `responses` has `record_id`, `target_uri`, `date`, `headers` (HTTP header
    lines) and `payload` (decoded html); other columns are ignored. If it also has
    `payload_digest`, the digest of the archived bytes, that is copied unchanged;
    otherwise the payload is hashed as UTF-8. Empty header values are left out. A null payload counts as empty: both records are written,
    the conversion without text. Responses without an identifier get records with
    identifiers from their URI, date and digest. Repeated responses give repeated records under
    the same identifiers.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                columns = [column.to_pylist() for column in batch.slice(at, 500).columns]
                rows = [record for row in zip(*columns) for record in derived_records(*row)]
                types = [pa.int64() if name == "content_length" else pa.string() for name in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    given = ["record_id", "target_uri", "date", "headers", "payload"]
    given += [name for name in responses.columns if name == "payload_digest"]
    columns = [F.col(name).cast("string") for name in given]
    return responses.select(columns).mapInArrow(derive, SCHEMA)


def write_archive(records: DataFrame, path: str) -> None:
    """Write the records as gzipped WARC files, one per task, in a new folder."""
    records.select("record").write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)
