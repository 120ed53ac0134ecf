"""Metadata and plain-text records derived from the responses of a web archive.

Every WARC response record gives two records: a ``metadata`` record, whose JSON block
holds all WARC and HTTP headers of the source as pairs, its title and links, and a ``conversion``
record with the page's plain text. Chunked, gzip and deflate bodies are put together first. Both name the response in ``WARC-Refers-To`` and keep
its target, date and payload digest; the conversion also names the metadata record.
Record ids are made from the response's id, so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import with_package

RECORD_TYPE = ("array<struct<record_type: string, record_id: string, refers_to: string, "
               "target_uri: string, block_digest: string, record: binary>>")
FIELDS = ["record_type", "record_id", "refers_to", "target_uri", "block_digest", "record"]

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)",
                    re.DOTALL | re.IGNORECASE)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|"
                    r"title|blockquote|pre)\b[^>]*>", re.IGNORECASE)
TAG = re.compile(r"</?[A-Za-z!?][^>]*>")
TITLE = re.compile(r"<title[^>]*>([^<]*)", re.IGNORECASE)
HREF = re.compile(r"<a\s(?:[^>]*?\s)?href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
CHARSET = re.compile(r"charset=\"?([\w-]+)", re.IGNORECASE)

Headers = list[tuple[str, str]]


def headers_of(block: bytes) -> tuple[str, Headers, bytes]:
    """First line, headers and rest of a block of header lines that a blank line ends.

    Headers stay in their order, repeated ones too.
    """
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, [(name.strip(), value.strip()) for name, colon, value in pairs if colon], rest


def value_of(headers: Headers, name: str) -> str:
    """The first header with a name, in any letter case, or an empty text."""
    return next((v for k, v in headers if k.lower() == name.lower()), "")


def joined_chunks(body: bytes) -> bytes:
    """A body sent in chunks put together; one that is not in chunks stays as it is."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", size):
            return b"".join(parts) if parts else body
        length = int(size, 16)
        if not length:
            break
        parts.append(body[end + 2:end + 2 + length])
        at = end + 4 + length
    return b"".join(parts)


def unpacked(body: bytes, encodings: str) -> bytes:
    """A body without its gzip or deflate encodings; what cannot be unpacked stays as it is."""
    for name in reversed(encodings.lower().split(",")):
        if name.strip() in ("gzip", "x-gzip", "deflate"):
            for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
                try:
                    body = zlib.decompressobj(window).decompress(body)
                    break
                except zlib.error:
                    continue
    return body


def tagged_part(page: str) -> tuple[str, str]:
    """A page up to its last tag end, and the rest, in which no tag can be complete.

    Searches for tags only see the first part: there every tag that opens also ends, so
    none is looked for again and again to the end of the page.
    """
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def links_of(page: str) -> list[str]:
    """The targets of a page's links, quoted or not, in order."""
    found = (HREF.match(tag[0]) for tag in TAG.finditer(tagged_part(page)[0]))
    return [html.unescape(m[m.lastindex]) for m in found if m]


def plain_text(page: str) -> str:
    """The visible text of a page: one line per block, white space reduced."""
    tagged, rest = tagged_part(HIDDEN.sub(" ", page))
    text = TAG.sub("", BREAKS.sub("\n", tagged)) + rest
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(block: bytes) -> str:
    """A labelled SHA-1 digest in the archive format's base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def build_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record in WARC format."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def derive_records(record: bytes) -> list[dict]:
    """The metadata and conversion records of a response; none for anything else."""
    _, warc, block = headers_of(record)
    if value_of(warc, "WARC-Type").lower() != "response":
        return []
    size = value_of(warc, "Content-Length")
    status, http, body = headers_of(block[:int(size)] if size.isdigit() else block)
    if "chunked" in value_of(http, "Transfer-Encoding").lower():
        body = joined_chunks(body)
    content = unpacked(body, value_of(http, "Content-Encoding"))
    kind = CHARSET.search(value_of(http, "Content-Type"))
    try:
        page = content.decode(kind[1] if kind else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    source, target = value_of(warc, "WARC-Record-ID"), value_of(warc, "WARC-Target-URI")
    title = TITLE.search(tagged_part(page)[0])
    described = {"source": warc, "status": status, "http": http,
                 "title": html.unescape(title[1]).strip() if title else None,
                 "links": links_of(page)}
    ids = {name: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}')}>"
           for name in ("metadata", "conversion")}
    made = []
    for name, out_type, out in (
            ("metadata", "application/json", json.dumps(described, ensure_ascii=False).encode()),
            ("conversion", "text/plain; charset=utf-8", plain_text(page).encode())):
        headers = {"WARC-Type": name, "WARC-Record-ID": ids[name], "WARC-Refers-To": source,
                   "WARC-Concurrent-To": ids["metadata"] if name == "conversion" else "",
                   "WARC-Target-URI": target, "WARC-Date": value_of(warc, "WARC-Date"),
                   "WARC-Payload-Digest": value_of(warc, "WARC-Payload-Digest") or digest(body),
                   "WARC-Block-Digest": digest(out), "Content-Type": out_type,
                   "Content-Length": str(len(out))}
        made.append(dict(zip(FIELDS, (name, ids[name], source, target,
                                      headers["WARC-Block-Digest"], build_record(headers, out)))))
    return made


def derive(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """The derived records of a table with one WARC record per row, two rows per response.

    Columns: ``record_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``block_digest`` and the whole ``record``, ready to be appended to an archive file.
    Null, empty and other than response records give no rows; a response without a body
    gives a conversion record with an empty block. Other columns are ignored.
    """
    def derived(records: pa.Array) -> pa.Array:
        kinds = [(f, pa.binary() if f == "record" else pa.string()) for f in FIELDS]
        return pa.array([derive_records(r.as_py() or b"") for r in records],
                        pa.list_(pa.struct(kinds)))

    made = F.arrow_udf(derived, RECORD_TYPE)(F.col(record_col).cast("binary"))
    return with_package(responses).select(F.explode(made).alias("r")).select("r.*")
