"""The flat order-line CSV export: encoding detection over the whole input and reading.

The export is UTF-8 or ISO-8859-1.  Detection reads the input once as
ISO-8859-1, which maps every byte to one character, so encoding each field back
gives its exact bytes.  A distributed aggregate then checks that every field is
valid UTF-8; because separators, quotes and line breaks are ASCII, a multi-byte
sequence never spans two fields, so this equals checking the whole input.  The
result is decoded from those same bytes, so no second parse with another charset
is needed.

Bytes 0x80-0x9F are control characters in ISO-8859-1 but letters and signs in
windows-1252.  Input that is not UTF-8 and holds such bytes is refused unless
windows-1252 is asked for, in which case those positions are mapped to their
windows-1252 characters.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
CP1252 = "windows-1252"

# windows-1252 characters at bytes 0x80-0x9F, in byte order; the five undefined
# positions (0x81, 0x8D, 0x8F, 0x90, 0x9D) keep their ISO-8859-1 control characters.
CP1252_HIGH = (
    "€\u0081‚ƒ„…†‡ˆ‰Š‹Œ\u008dŽ\u008f"
    "\u0090‘’“”•–—˜™š›œ\u009džŸ"
)
C1_CONTROLS = "".join(chr(b) for b in range(0x80, 0xA0))

# A quoted field from one separator to the next.
COMPLETE_FIELD = r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'

log = logging.getLogger(__name__)


class EncodingRefused(ValueError):
    """The input holds windows-1252 bytes and no encoding was given."""


def _raw_fields(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("encoding", LATIN1)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a record may go on after the end of its line, so that only whole files can be parsed.

    No record does if each line consists of complete fields: either without quotes, or
    wholly quoted with inner quotes doubled.  Lines with other quotes, lone carriage
    returns or nothing but blanks count as breaks too, since the two ways of parsing
    read them differently.
    """
    line = F.regexp_replace("value", "\r$", "")
    rest = F.regexp_replace(line, COMPLETE_FIELD, "")
    odd = rest.contains('"') | line.contains("\r") | ((F.trim(line) == "") & (line != ""))
    return not spark.read.option("lineSep", "\n").text(path).where(odd).isEmpty()


def _bytes(c: Column) -> Column:
    return F.encode(c, LATIN1)


def detect_encoding(raw: DataFrame) -> str:
    """UTF-8 when every field's bytes are valid UTF-8, else ISO-8859-1 (or refuse)."""
    # All fields of a row joined by an ASCII separator: one check per row.
    line = F.concat_ws("\n", *[F.col(f"`{name}`") for name in raw.columns])
    valid = F.is_valid_utf8(_bytes(line))
    c1 = line.rlike("[\u0080-\u009f]")
    row = raw.agg(F.bool_and(valid).alias("utf8"), F.bool_or(c1).alias("c1")).first()
    header = "\n".join(raw.columns)
    if row["utf8"] is not False and _is_utf8(header):
        return UTF8
    if row["c1"] or any(c in C1_CONTROLS for c in header):
        raise EncodingRefused(
            "input is neither UTF-8 nor ISO-8859-1 text; it holds windows-1252 bytes 0x80-0x9F. "
            "Pass encoding='windows-1252' to read it."
        )
    return LATIN1


def _is_utf8(latin1: str) -> bool:
    try:
        latin1.encode(LATIN1).decode(UTF8)
    except UnicodeDecodeError:
        return False
    return True


def column_names(raw: list[str], encoding: str) -> list[str]:
    """Header names that were read as ISO-8859-1, in their own encoding and without a byte-order mark."""
    if encoding.upper() == LATIN1:
        return raw
    if encoding.upper() != UTF8:
        return [name.translate(str.maketrans(C1_CONTROLS, CP1252_HIGH)) for name in raw]
    first, *others = [name.encode(LATIN1).decode(UTF8) for name in raw]
    # After a mark the parser takes the quotes of the first name as part of it.
    return [first[1:].strip('"') if first.startswith("\ufeff") else first, *others]


def _decoder(encoding: str):
    encoding = encoding.upper()
    if encoding == UTF8:
        return lambda c: F.decode(_bytes(c), UTF8)
    if encoding == LATIN1:
        return lambda c: c
    if encoding in ("WINDOWS-1252", "CP1252"):
        return lambda c: F.translate(c, C1_CONTROLS, CP1252_HIGH)
    raise ValueError(f"unsupported encoding {encoding!r}")


def read_feed_csv(spark: SparkSession, path: str, encoding: str | None = None,
                  multi_line: bool | None = None) -> tuple[DataFrame, str]:
    """Read the export with header, every column as text; returns (rows, encoding used).

    Empty fields are null.  An export without quoted line breaks is split over many
    tasks, however few files it has; one with such breaks is read a file to a task.
    `multi_line` says which it is and saves the pass over the lines that finds out.
    """
    if multi_line is None:
        multi_line = has_quoted_line_breaks(spark, path)
    raw = _raw_fields(spark, path, multi_line)
    used = encoding or detect_encoding(raw)
    log.info("reading %s as %s%s", path, used, "" if encoding else " (detected)")
    decode = _decoder(used)
    named = zip(raw.columns, column_names(raw.columns, used), strict=True)
    return raw.select([decode(F.col(f"`{c}`")).alias(name) for c, name in named]), used
