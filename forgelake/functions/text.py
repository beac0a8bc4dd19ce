"""Case-insensitive keyword matching as column expressions."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose full lower-case mapping differs from the simple one-to-one
# mapping: capital I with dot above (full: i + combining dot) and capital
# sigma (full: final sigma at the end of a word).  Mapping them first makes
# lower() a simple per-code-point mapping that keeps offsets aligned.
_FULL_MAPPING_FROM = "İΣ"
_FULL_MAPPING_TO = "iσ"


def simple_lower(c: Column) -> Column:
    """Lower-case every code point by its simple one-to-one mapping."""
    return F.lower(F.translate(c, _FULL_MAPPING_FROM, _FULL_MAPPING_TO))


def occurrences(text: Column, term: str) -> Column:
    """Non-overlapping occurrences of ``term`` in ``text``, left to right, ignoring case.

    NULL text counts zero.  Removing every occurrence shortens the text by
    the term length once per occurrence.
    """
    needle = term.lower()
    lowered = simple_lower(text)
    removed = F.replace(lowered, F.lit(needle), F.lit(""))
    n = (F.char_length(lowered) - F.char_length(removed)) / F.lit(len(needle))
    return F.coalesce(n.cast("long"), F.lit(0).cast("long"))


def match_offsets(text: Column, term: str) -> Column:
    """Array of (start, stop) zero-based code-point offsets of each
    non-overlapping occurrence of ``term``, ignoring case (stop exclusive)."""
    needle = term.lower()
    parts = F.split(simple_lower(text), re.escape(needle), -1)
    n = F.size(parts) - 1
    length = len(needle)

    def start_of(i):
        before = F.slice(parts, 1, i + 1)
        return F.aggregate(before, F.lit(0), lambda acc, p: acc + F.char_length(p)) + i * F.lit(length)

    idx = F.sequence(F.lit(0), n - 1)
    return F.when(n > 0, F.transform(idx, lambda i: F.struct(start_of(i).cast("int").alias("start"),
                                                               (start_of(i) + length).cast("int").alias("stop"))))


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text; bytes that are none become U+FFFD, so no row can fail a job."""
    return F.make_valid_utf8(binary.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mentioned_logins(text: Column) -> Column:
    """Logins (A-Z lower-cased) that a text mentions as ``@login``; mail addresses don't count."""
    return F.array_distinct(F.regexp_extract_all(ascii_lower(text), F.lit("(?<![a-z0-9])@([a-z0-9-]+)"), F.lit(1)))
