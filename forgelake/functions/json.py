"""JSON column expressions.

Two access paths are used across the library:

* ``VARIANT`` (``try_parse_json``) when the JSON *type* of a value matters,
  for instance to tell the string ``"12"`` from the number ``12`` while
  validating an envelope.
* ``from_json`` with a narrow schema when only a few typed fields of a large
  document are needed; the parser skips everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON whitespace (RFC 8259): space, tab, line feed, carriage return.
_WS = "[ \\t\\r\\n]*"

# Follows the parsed text; see parse_variant.
_END_MARK = "end-of-text"

NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_variant(text) -> Column:
    """Strict parse of JSON text to VARIANT; NULL when the text is not one JSON value.

    The parser ignores whatever follows a complete value.  So the text is
    parsed as the first of two array elements: only if nothing follows the
    value is the second element the mark put there.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END_MARK}"]')))
    checked = F.transform(F.array(pair), lambda p: F.when(
        (F.try_variant_get(p, "$[1]", "string") == _END_MARK) & F.try_variant_get(p, "$[2]", "variant").isNull(),
        F.try_variant_get(p, "$[0]", "variant")))
    return F.get(checked, 0)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, as most writers' readers do; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def looks_like_object(text) -> Column:
    """True when the first non-whitespace character is '{'."""
    return _col(text).rlike("^" + _WS + "\\{")


def looks_like_array(text) -> Column:
    return _col(text).rlike("^" + _WS + "\\[")


def kind(v, path: str) -> Column:
    """JSON type name of the value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>',
    'VOID' for a JSON null), or NULL when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(_col(v), path, "variant"))


def is_null_or_absent(k: Column) -> Column:
    return k.isNull() | (k == F.lit("VOID"))


def is_numeric_kind(k: Column) -> Column:
    return k.rlike(NUMERIC_KIND)


def is_object_kind(k: Column) -> Column:
    return k.startswith("OBJECT")


def vget(v, path: str, dtype: str = "string") -> Column:
    """Typed field of a VARIANT; NULL when absent, null or of another type."""
    return F.try_variant_get(_col(v), path, dtype)


def json_text(v) -> Column:
    """Compact JSON text of a VARIANT value."""
    return F.to_json(_col(v))


def bind(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose value is computed exactly once per row.

    Catalyst pushes filters through projections by copying the projected
    expression into the predicate, so a filter on a field of a parsed
    document would parse the document again for every predicate.  Columns
    produced by a generator are opaque to that rewrite: binding the parse
    through ``inline`` of a one-element array keeps it to a single
    evaluation while filters above still run in the same codegen stage.
    """
    fields = [e.alias(name) for name, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def parse_fields(text, ddl: str) -> Column:
    """Narrow typed parse of JSON text (fields not named are skipped)."""
    return F.from_json(_col(text), ddl)


def json_field(text, path: str) -> Column:
    """Value at a JSON path as text (strings unquoted); NULL when absent or a JSON null."""
    return F.get_json_object(_col(text), path)


def json_element(text, path: str, index) -> Column:
    """Element ``index`` (a column or int, zero-based) of the array at ``path``, as text."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.call_function("get_json_object", _col(text),
                           F.concat(F.lit(path + "["), idx.cast("string"), F.lit("]")))


def json_length(text, path: str) -> Column:
    """Length of the array at ``path``; NULL for anything that is not an array."""
    return F.json_array_length(F.get_json_object(_col(text), path))


def with_parsed(name: str, text: str, ddl: str):
    """A ``DataFrame.transform`` step: parse column ``text`` with schema ``ddl``
    once, as column ``name`` (see :func:`bind`)."""
    return lambda df: bind(df, **{name: F.from_json(F.col(text), ddl)})
