"""Landed ZIP archives: listing, expansion into text records, and layout detection.

Archives are not splittable, so Spark parallelises across archives: each
task opens the archives of its rows with ``zipfile`` inside ``mapInPandas``
and yields bounded Arrow batches of records. Everything after the
expansion (header resolution, field splitting, filtering, joins) runs as
Spark expressions on the JVM.

Decoding is chosen per member: UTF-8 when all its bytes are valid UTF-8,
else Latin-1; a UTF-8 byte-order mark is dropped. Records are split at LF
or CRLF outside double quotes; record 0 is the header.
"""

from __future__ import annotations

import codecs
import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsbook.functions.periods import archive_quarter, archive_year
from claimsbook.functions.text import strip_ws
from claimsbook.session import ship_to_executors

BOM = b"\xef\xbb\xbf"
TEXT_SUFFIXES = (".csv", ".txt")
SPREADSHEET_SUFFIXES = (".xlsx", ".xls")
BATCH_ROWS = 50_000
HEAD_CHARS = 2_000

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("bom", T.BooleanType()),
        T.StructField("header", T.StringType()),
        T.StructField("head", T.StringType()),
    ]
)


CHUNK_BYTES = 1 << 20


def decode_member(raw: bytes) -> tuple[str, str, bool]:
    """Text, encoding name and byte-order-mark flag of one member held in memory."""
    bom = raw.startswith(BOM)
    body = raw[len(BOM):] if bom else raw
    try:
        return body.decode("utf-8"), "UTF-8", bom
    except UnicodeDecodeError:
        return body.decode("latin-1"), "ISO-8859-1", bom


def records_from_pieces(pieces: Iterator[str]) -> Iterator[str]:
    """Join LF-separated pieces into records, keeping line breaks inside double quotes.

    A CR before the break is dropped, so CRLF and LF both end a record; a
    final empty line is no record.
    """
    buf: str | None = None
    quotes = 0
    pending: str | None = None
    for p in pieces:
        if buf is None:
            buf, quotes = p, p.count('"')
        else:
            buf, quotes = buf + "\n" + p, quotes + p.count('"')
        if quotes % 2 == 0:
            if pending is not None:
                yield pending
            pending = buf[:-1] if buf.endswith("\r") else buf
            buf = None
    if buf is not None:
        if pending is not None:
            yield pending
        pending = buf[:-1] if buf.endswith("\r") else buf
    if pending is not None and pending != "":
        yield pending


def split_records(text: str) -> list[str]:
    """Records of a whole text, split at LF or CRLF outside double quotes."""
    return list(records_from_pieces(iter(text.split("\n"))))


def _text_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [i for i in archive.infolist() if not i.is_dir() and i.filename.lower().endswith(TEXT_SUFFIXES)]


def _check_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[str, bool]:
    """Read a member once, in bounded chunks: its encoding and BOM flag; a damaged member raises."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    valid = True
    with archive.open(info) as f:
        first = f.read(CHUNK_BYTES)
        bom = first.startswith(BOM)
        chunk = first[len(BOM):] if bom else first
        while chunk:
            if valid:
                try:
                    decoder.decode(chunk)
                except UnicodeDecodeError:
                    valid = False
            chunk = f.read(CHUNK_BYTES)
        if valid:
            try:
                decoder.decode(b"", final=True)
            except UnicodeDecodeError:
                valid = False
    return ("UTF-8" if valid else "ISO-8859-1"), bom


def _text_chunks(archive: zipfile.ZipFile, info: zipfile.ZipInfo, encoding: str, bom: bool) -> Iterator[str]:
    decoder = codecs.getincrementaldecoder("utf-8" if encoding == "UTF-8" else "latin-1")()
    with archive.open(info) as f:
        if bom:
            f.read(len(BOM))
        for chunk in iter(lambda: f.read(CHUNK_BYTES), b""):
            yield decoder.decode(chunk)
        yield decoder.decode(b"", final=True)


def _pieces(chunks: Iterator[str]) -> Iterator[str]:
    rest = ""
    for chunk in chunks:
        parts = (rest + chunk).split("\n")
        rest = parts.pop()
        yield from parts
    yield rest


def _open(content: bytes):
    """A readable archive with its checked text members, or the error text.

    Every text member is read through once (checking its CRC and choosing
    its encoding) before any record is emitted, so a damaged archive gives
    one error row and no partial records.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [(info, *_check_member(archive, info)) for info in _text_members(archive)]
        return archive, members, None
    except Exception as exc:
        # A truncated or corrupt archive is reported as an error row, not raised.
        return None, None, f"{type(exc).__name__}: {exc}"


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _checks(batches):
    for pdf in batches:
        errors = []
        for content in pdf["content"]:
            archive, _, error = _open(content)
            errors.append(error)
            if error is None:
                archive.close()
        yield pdf.assign(error=errors)[CHECK_SCHEMA.fieldNames()]


def _records(batches, chosen=None):
    """Records of all text members; ``chosen`` may drop some of a member's numbered records."""
    rows: list[tuple] = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            archive, members, error = _open(content)
            if error is not None:
                rows.append((path, None, None, None, error))
                continue
            for info, encoding, bom in members:
                numbered = enumerate(records_from_pieces(_pieces(_text_chunks(archive, info, encoding, bom))))
                for no, line in chosen(numbered) if chosen else numbered:
                    rows.append((path, info.filename, no, line, None))
                    if len(rows) >= BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=RECORD_SCHEMA.fieldNames())
                        rows = []
            archive.close()
    if rows:
        yield pd.DataFrame(rows, columns=RECORD_SCHEMA.fieldNames())


def _head(chunks: Iterator[str], size: int) -> str:
    out = ""
    for chunk in chunks:
        out += chunk
        if len(out) >= size:
            break
    return out[:size]


def _members(batches):
    rows: list[tuple] = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            archive, members, error = _open(content)
            if error is not None:
                continue
            for info, encoding, bom in members:
                header = next(records_from_pieces(_pieces(_text_chunks(archive, info, encoding, bom))), None)
                head = _head(_text_chunks(archive, info, encoding, bom), HEAD_CHARS)
                rows.append((path, info.filename, encoding, bom, header, head))
            for info in archive.infolist():
                if info.filename.lower().endswith(SPREADSHEET_SUFFIXES):
                    rows.append((path, info.filename, None, None, None, None))
            archive.close()
    yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames())


def archive_records(blobs: DataFrame) -> DataFrame:
    """Text records of every .csv/.txt member of every archive; one error row per corrupt archive."""
    ship_to_executors(_records)
    return blobs.select("path", "content").mapInPandas(_records, RECORD_SCHEMA)


def expense_records(blobs: DataFrame, account: str | None, head_chars: int | None) -> DataFrame:
    """The archives' records without the ledger text that no expense comes from.

    The layout is chosen while a member is read: generic members come whole, and
    ledgers with their header and the records in which some field is
    ``account`` (none when None). Corrupt archives give an error row each.
    """
    field = None if account is None else re.compile(rf'(?:^|;)[\s"]*{re.escape(account)}[\s"]*(?:;|$)')

    def chosen(numbered: Iterator[tuple[int, str]]) -> Iterator[tuple[int, str]]:
        for no, header in numbered:
            yield no, header
            if not all(name in header.upper()[:head_chars] for name in LEDGER_REQUIRED):
                yield from numbered
            elif field is not None:
                yield from ((n, line) for n, line in numbered if field.search(line))
            return

    ship_to_executors(_records)
    return blobs.select("path", "content").mapInPandas(lambda batches: _records(batches, chosen), RECORD_SCHEMA)


def check_archives(blobs: DataFrame) -> DataFrame:
    """Read every text member of every archive through: ``error`` tells why an archive is damaged, null if it is whole."""
    ship_to_executors(_checks)
    return blobs.select("path", "modified_at", "length", "content").mapInPandas(_checks, CHECK_SCHEMA)


def archive_members(blobs: DataFrame, spreadsheets: bool = False) -> DataFrame:
    """One row per .csv/.txt member of each readable archive: encoding, BOM, header and leading text.

    With ``spreadsheets`` their members come too, by name alone.
    """
    ship_to_executors(_members)
    found = blobs.select("path", "content").mapInPandas(_members, MEMBER_SCHEMA)
    return found if spreadsheets else found.filter(F.col("encoding").isNotNull())


def landed_manifest(blobs: DataFrame) -> DataFrame:
    """Archives whose name stands for a quarter, with that period; content is not read."""
    rows = blobs.select(
        "path",
        archive_year(F.col("path")).alias("year"),
        archive_quarter(F.col("path")).alias("quarter"),
        "modified_at",
        "length",
    )
    return rows.filter(F.col("year").isNotNull())


LEDGER_REQUIRED = ("REG_ANS", "CD_CONTA_CONTABIL", "VL_SALDO_FINAL")
LAYOUT_HEAD = 500


def detect_layout(members: DataFrame, head_chars: int | None = LAYOUT_HEAD) -> DataFrame:
    """Route each member to the ledger or the generic reader, with its delimiter.

    The names a ledger needs are looked for in the header's first ``head_chars``
    characters, or in all of it when None.
    """
    head = F.upper(F.coalesce(F.col("header"), F.lit("")))
    if head_chars is not None:
        head = F.substring(head, 1, head_chars)
    is_ledger = F.lit(True)
    for name in LEDGER_REQUIRED:
        is_ledger = is_ledger & head.contains(name)
    has_semicolon = F.coalesce(F.col("header"), F.lit("")).contains(";")
    return members.select(
        "path",
        "member",
        F.when(is_ledger, "ledger").otherwise("generic").alias("layout"),
        F.when(is_ledger | has_semicolon, ";").otherwise(",").alias("delimiter"),
        "header",
    )


def split_fields(line: Column, delimiter: Column, width: int) -> Column:
    """Fields of a delimited record with '"' quoting, as an array of ``width`` strings."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    semi = F.from_csv(line, schema, {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    comma = F.from_csv(line, schema, {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})

    def as_array(parsed: Column) -> Column:
        return F.array(*[parsed[f"c{i}"] for i in range(width)])

    return F.when(delimiter == ";", as_array(semi)).otherwise(as_array(comma))


GENERIC_RULES = {
    "tax_id": ("cnpj",),
    "amount": ("valor", "despesa"),
    "legal_name": ("razao", "social", "denominacao"),
}


def header_width(layouts: DataFrame) -> int:
    """The widest header, in fields; a one-row aggregate."""
    w = layouts.agg(
        F.max(F.size(F.split(F.coalesce(F.col("header"), F.lit("")), "[;,]", -1)))
    ).first()[0]
    return max(int(w or 1), 8)


def _first_match(headers: Column, needles: tuple[str, ...]) -> Column:
    """1-based position of the first header containing any needle (lower case), 0 if none."""
    def test(h):
        low = F.lower(strip_ws(h))
        hit = F.lit(False)
        for n in needles:
            hit = hit | F.coalesce(low.contains(n), F.lit(False))
        return hit

    return F.array_position(F.transform(headers, test), True).cast("int")


def resolve_columns(layouts: DataFrame, width: int) -> DataFrame:
    """Canonical column positions of each generic member, from its header."""
    generic = layouts.filter(F.col("layout") == "generic").withColumn(
        "_h", split_fields(F.coalesce(F.col("header"), F.lit("")), F.col("delimiter"), width)
    )
    parts = []
    for canonical, needles in GENERIC_RULES.items():
        pos = _first_match(F.col("_h"), needles)
        parts.append(
            generic.select(
                "path",
                "member",
                F.lit(canonical).alias("canonical"),
                strip_ws(F.element_at(F.col("_h"), F.when(pos > 0, pos).otherwise(1))).alias("header"),
                pos.cast("int").alias("position"),
            ).filter(F.col("position") > 0)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def generic_positions(layouts: DataFrame, width: int) -> DataFrame:
    """Positions of the tax-id, amount and name columns of each generic member (0 when absent)."""
    generic = layouts.filter(F.col("layout") == "generic").withColumn(
        "_h", split_fields(F.coalesce(F.col("header"), F.lit("")), F.col("delimiter"), width)
    )
    return generic.select(
        "path",
        "member",
        "delimiter",
        _first_match(F.col("_h"), GENERIC_RULES["tax_id"]).alias("p_tax"),
        _first_match(F.col("_h"), GENERIC_RULES["amount"]).alias("p_amount"),
        _first_match(F.col("_h"), GENERIC_RULES["legal_name"]).alias("p_name"),
    )


def ledger_positions(layouts: DataFrame, width: int) -> DataFrame:
    """Positions of the ledger columns in each ledger member, matched by trimmed upper-case name."""
    led = layouts.filter(F.col("layout") == "ledger").withColumn(
        "_h", F.transform(split_fields(F.col("header"), F.lit(";"), width), lambda h: F.upper(strip_ws(h)))
    )
    cols = {"reg_ans": "REG_ANS", "cd_conta_contabil": "CD_CONTA_CONTABIL", "vl_saldo_final": "VL_SALDO_FINAL"}
    return led.select(
        "path", "member", *[F.array_position(F.col("_h"), v).cast("int").alias(f"pos_{k}") for k, v in cols.items()]
    ).filter((F.col("pos_reg_ans") > 0) & (F.col("pos_cd_conta_contabil") > 0) & (F.col("pos_vl_saldo_final") > 0))


def classify_files(members: DataFrame) -> DataFrame:
    """Members that look like expense files by file name or header, with a fallback per archive.

    Folder names do not count, and spreadsheets are judged by name alone. Where
    an archive has no such member, text members whose header holds a tax id and
    an amount column are taken.
    """
    name = F.lower(F.substring_index("member", "/", -1))
    head = F.lower(F.coalesce(F.regexp_extract("head", r"\A[^\r\n]*", 0), F.lit("")))
    direct = F.lit(False)
    for w in ("despesa", "evento", "sinistro"):
        direct = direct | name.contains(w) | head.contains(w)
    head15 = F.substring(head, 1, 1500)
    fallback = head15.contains("cnpj") & (head15.contains("valor") | head15.contains("despesa"))
    flagged = members.select("path", "member", direct.alias("_direct"), fallback.alias("_fallback"))
    hits = flagged.groupBy("path").agg(F.max(F.col("_direct").cast("int")).alias("_any"))
    keep = F.col("_direct") | ((F.col("_any") == 0) & F.col("_fallback"))
    return flagged.join(hits, "path").filter(keep).select("path", "member").distinct()
