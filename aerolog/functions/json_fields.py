"""Reading top-level fields of feed records stored as JSON text.

Each record is parsed once into a VARIANT; fields are read from it. The
VARIANT keeps unquoted numbers as exact decimals, so ``0.0001`` stays
``0.0001`` rather than the ``1.0E-4`` a double-based JSON reader prints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts whose meaning depends on whether the JSON value was a number:
# integral digits (an integer or a decimal like 12.0) and exponent forms.
_TYPE_SENSITIVE = r"^-?[0-9]+$|^-?[0-9]+\.[0-9]+E-?[0-9]+$"


def parse_record(record: Column | str) -> Column:
    """Parse JSON text into a VARIANT; text that is not JSON gives null."""
    return F.try_parse_json(F.col(record) if isinstance(record, str) else record)


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field_variant(v: Column, key: str) -> Column:
    """The VARIANT value of a top-level key (null if absent or not an object)."""
    return F.try_variant_get(v, _path(key), "variant")


def is_object(v: Column, record: Column | None = None) -> Column:
    """True when the parsed record is a JSON object.

    With the source text at hand the test is a cheap look at its first
    character; otherwise the VARIANT's type is inspected.
    """
    if record is not None:
        return v.isNotNull() & record.rlike(r"^[ \t\r\n]*\{")
    return F.schema_of_variant(v).startswith("OBJECT")


def _plain_decimal_text(text: Column) -> Column:
    """Plain decimal form of a number printed in exponent form."""
    plain = text.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", ".0")
    return F.coalesce(trimmed, text)


def typed_text(v: Column, key: str, text: Column) -> Column:
    """Correct a field's string rendering by the JSON type of its value.

    Only texts that look integral or use an exponent need this: an unquoted
    decimal such as ``12.0`` renders as ``12`` and gets its fraction back,
    and doubles render in exponent form and are written out plainly.
    """
    kind = F.schema_of_variant(field_variant(v, key))
    # Whole numbers beyond 64 bits are decimals too, but had no fraction.
    return (F.when(kind.startswith("DECIMAL") & text.rlike("^-?[0-9]{1,18}$"), F.concat(text, F.lit(".0")))
            .when(kind == "DOUBLE", _plain_decimal_text(text))
            .otherwise(text))


def field_text(v: Column, key: str, text: Column | None = None, exact: bool = True) -> Column:
    """A top-level value as text, as sent.

    Strings come back unquoted and unescaped, exactly as sent. JSON null and an
    absent key give null. Unquoted numbers give their literal text in plain
    decimal form: decimals keep a fractional part (``12.0``), integers stay
    integers, exponent forms are written out (``0.00001``). ``text`` may pass
    the value already read as a string.

    With ``exact=False`` only exponent forms are corrected: the text then
    always denotes the same number, which is all a numeric cast needs, and
    the common integral values skip the type lookup.
    """
    if text is None:
        text = F.try_variant_get(v, _path(key), "string")
    sensitive = text.rlike(_TYPE_SENSITIVE) if exact else text.contains("E")
    return F.when(sensitive, typed_text(v, key, text)).otherwise(text)


def has_padded_number(record: Column) -> Column:
    """True when the text holds an unquoted number whose fraction ends in zero, as in ``12.50``."""
    return record.rlike(r":\s*-?[0-9]+\.[0-9]*0\s*[,}]")


def with_sent_zeros(text: Column, key: str, record: Column) -> Column:
    """A number's text with the trailing zeros it was sent with, which a parsed value no longer has."""
    sent = F.regexp_extract(record, rf'"\Q{key}\E"\s*:\s*(-?[0-9]+\.[0-9]+)\s*[,}}]', 1)
    number = "decimal(38,18)"
    return F.when(sent.try_cast(number) == text.try_cast(number), sent).otherwise(text)
