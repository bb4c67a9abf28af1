"""The landing fingerprint of a feed record, computed as a column.

The fingerprint is SHA-256 over the UTF-8 bytes of a canonical JSON object
holding nine fields in sorted key order, written with ``", "`` and ``": "``
separators, ``null`` for absent keys, non-ASCII text unescaped and lower-case
``\\u00XX`` escapes for other control characters. Numbers are written in their
shortest round-trip form (``0.0001``, ``12.0``, ``1e-05``). The value fields
``avg_value``, ``min_value`` and ``max_value`` are not covered, so a corrected
value under those names keeps its fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.functions.json_fields import field_variant, is_object, parse_record
from aerolog.operators.fence import fence

# The nine fields the fingerprint covers, in the sorted order they are written.
FINGERPRINT_FIELDS = (
    "city", "country", "last_update", "pollutant_avg", "pollutant_id",
    "pollutant_max", "pollutant_min", "state", "station",
)


def _lower_hex_escapes(text: Column) -> Column:
    """Lower-case the hex letter of ``\\u000B``-style escapes, not escaped backslashes."""
    out = text
    for letter in "ABCDEF":
        out = F.regexp_replace(out, r"(?<!\\)((?:\\\\)*\\u00[01])" + letter, "$1" + letter.lower())
    return F.when(text.rlike(r"\\u00[01][A-F]"), out).otherwise(text)


def _python_double(js: Column) -> Column:
    """Rewrite a Java double rendering in the shortest-repr style of Python.

    Java prints plain digits for 1e-3 <= |x| < 1e7, which Python prints the
    same way. Otherwise Java uses ``d.dddE[-]x``: Python writes exponents
    from -4 to 15 as plain digits and the rest as ``d.ddde[+-]xx``.
    """
    exponent = F.regexp_extract(js, r"E(-?[0-9]+)$", 1).cast("int")
    plain = F.regexp_replace(js.try_cast("decimal(38,20)").cast("string"), r"\.?0+$", "")
    plain = F.when(plain.contains("."), plain).otherwise(F.concat(plain, F.lit(".0")))
    sci = F.regexp_replace(js, r"\.0E", "E")
    sci = F.regexp_replace(sci, r"E(-?)([0-9])$", "E$10$2")
    sci = F.regexp_replace(F.regexp_replace(sci, "E-", "e-"), "E", "e+")
    return (F.when(exponent.isNull(), js)
            .when((exponent >= -4) & (exponent < 16), plain)
            .otherwise(sci))


def canonical_value(v: Column, key: str) -> Column:
    """JSON text of one fingerprint field: ``null`` when absent or JSON null."""
    return _canonical_from(field_variant(v, key))


def _canonical_from(fv: Column) -> Column:
    """JSON text of a field's VARIANT value (``null`` for SQL or JSON null).

    Strings, booleans and integers render as the VARIANT writes them. A
    decimal written without a fraction gets ``.0`` back (Python floats keep
    one), and doubles are rewritten to Python's shortest form.
    """
    js = F.to_json(fv)
    kind = F.schema_of_variant(fv)
    numeric = F.substring(js, 1, 1).rlike(r"[-0-9]")
    return (F.when(fv.isNull(), F.lit("null"))
            .when(~numeric, js)
            .when(kind.startswith("DECIMAL") & ~js.contains("."), F.concat(js, F.lit(".0")))
            .when(kind == "DOUBLE", _python_double(js))
            .otherwise(js))


def fingerprint_text(v: Column, record: Column | None = None) -> Column:
    """The canonical JSON text that is hashed (null if the record is no object)."""
    parts = []
    for i, key in enumerate(FINGERPRINT_FIELDS):
        sep = "{" if i == 0 else ", "
        parts.append(F.lit(f'{sep}"{key}": '))
        parts.append(canonical_value(v, key))
    parts.append(F.lit("}"))
    return F.when(is_object(v, record), _lower_hex_escapes(F.concat(*parts)))


def record_fingerprint(record: Column | str) -> Column:
    """SHA-256 hex fingerprint of a record's JSON text."""
    record = F.col(record) if isinstance(record, str) else record
    return F.sha2(fingerprint_text(parse_record(record), record), 256)



def with_fingerprint(df: DataFrame, record: str = "record", out: str = "record_hash") -> DataFrame:
    """Add the fingerprint of a JSON text column, computed once per row.

    The parse, the per-field renderings and the hash are separate projections,
    and a fence keeps later filters and join keys from re-evaluating them.
    """
    cols = [c for c in df.columns if c != out]
    parsed = df.select(*cols, parse_record(F.col(record)).alias("_fp_v"))
    fields = parsed.select(*cols, "_fp_v", *[
        field_variant(F.col("_fp_v"), k).alias(f"_fp_{i}") for i, k in enumerate(FINGERPRINT_FIELDS)])
    texts = fields.select(*cols, "_fp_v", *[
        _canonical_from(F.col(f"_fp_{i}")).alias(f"_fp_{i}") for i in range(len(FINGERPRINT_FIELDS))])
    parts = []
    for i, key in enumerate(FINGERPRINT_FIELDS):
        parts.append(F.lit(("{" if i == 0 else ", ") + f'"{key}": '))
        parts.append(F.col(f"_fp_{i}"))
    parts.append(F.lit("}"))
    text = F.when(is_object(F.col("_fp_v"), F.col(record)), _lower_hex_escapes(F.concat(*parts)))
    return fence(texts.select(*cols, F.sha2(text, 256).alias(out)))
