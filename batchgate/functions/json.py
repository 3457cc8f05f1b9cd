"""Column expressions for decoding message payloads.

Payloads are JSON text.  A payload is usable only if it is *strict* JSON
holding an object: no single quotes or unquoted names, no truncation, nothing
after the closing brace.

Field values are handled as variants, which keep the difference between an
absent field (SQL NULL) and a JSON null (the text ``null``), and between the
string ``"3"`` and the number ``3``.  Results leave the decoder as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign and ASCII digits only; `\z` so that a trailing newline fails.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# JSON text starts with optional JSON whitespace and then an object brace.
OBJECT_START = r"^[ \t\n\r]*\{"

# The reader's own limits would drop valid payloads; a report message may have 200 MiB.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                       "maxStringLen": "2000000000", "maxNestingDepth": "1000000"}

# A JSON string, written so that long ones need no recursion.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
# Numbers that a variant doesn't give back as they were: all-zero fractions, exponents and more than 38 digits.
_ODD_NUMBER = r"[0-9]\.0+([^0-9]|$)|[0-9]{38}|[:,\[\s]-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+\s*[,\]}]"

# Options of the JSON reader that accept the loose syntax of lenient parsers.
LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "true",
    "allowLeadingZerosForNumbers": "true",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_fields(value: Column | str, *names: str) -> Column:
    """The named fields of the payload as a struct of VARIANTs if it is strict JSON holding one object, else NULL.

    A field is NULL when absent and a JSON null when null; of a repeated name the
    last value counts.  The payload is parsed once, as the first element of an array
    that ends with a digest of the payload: text after the object either breaks the
    array or adds an element.
    """
    value = _col(value)
    digest = F.xxhash64(value).cast("string")
    fields = ", ".join(f"`{n}` variant" for n in names)
    found = F.from_json(F.concat(F.lit("["), value, F.lit(',{"payload digest":"'), digest, F.lit('"}]')),
                        f"array<struct<{fields}, `payload digest` string>>", STRICT_JSON_OPTIONS)
    whole = (F.size(found) == 2) & (F.get(found, F.lit(1))["payload digest"] == digest)
    return F.when(value.rlike(OBJECT_START) & whole, F.get(found, F.lit(0)))


def lenient_fields(value: Column | str, *names: str) -> Column:
    """Like `strict_fields`, for any payload that a lenient JSON reader takes as an object.

    Accepts single-quoted strings, unquoted field names and similar loose
    syntax; still requires an object.
    """
    value = _col(value)
    parsed = F.from_json(value, "variant", LENIENT_JSON_OPTIONS)
    fields = F.struct(*(F.try_variant_get(parsed, f"$.{n}", "variant").alias(n) for n in names))
    return F.when(value.rlike(OBJECT_START) & parsed.isNotNull(), fields)


def _exact_text(value: Column, name: str) -> Column:
    """JSON text of field `name`, which holds no string, with every number as the payload writes it.

    Numbers outside strings are turned into strings that start with a control
    character, which no JSON text holds as such, and back after reading.
    """
    parted = F.replace(F.regexp_replace(value, f"({_STRING})|({_NUMBER})", "$1\u0001$2\u0002"), F.lit("\u0001\u0002"), F.lit(""))
    quoted = F.replace(F.replace(parted, F.lit("\u0001"), F.lit('"\\u0001')), F.lit("\u0002"), F.lit('"'))
    text = F.from_json(quoted, f"struct<`{name}` string>", STRICT_JSON_OPTIONS)[name]
    return F.regexp_replace(text, f'^\u0001({_NUMBER})$|"\\\\u0001({_NUMBER})"', "$1$2")


def with_field_texts(df: DataFrame, found: str, fields: dict[str, str], value: str = "value") -> DataFrame:
    """Add the JSON text of payload fields, given as column name -> field name.

    `value` holds the payload and `found` its fields as a struct of variants.  A
    text is NULL when the field is absent and ``null`` for a JSON null.  Numbers
    keep their digits.  A value that no variant can hold, such as an object that
    repeats a name, is copied from the payload.
    """
    df = df.withColumns({column: F.to_json(F.col(found)[name]) for column, name in fields.items()})

    def text(column: str, name: str) -> Column:
        printed = F.col(column)
        # A number too large for a double prints like a string.
        text_itself = F.startswith(printed, F.lit('"')) & ~printed.isin('"Infinity"', '"-Infinity"') | (printed == "null")
        endless = printed.isin('"Infinity"', '"-Infinity"') & (F.schema_of_variant(F.col(found)[name]) == "STRING")
        hidden = F.col(found).isNotNull() & F.contains(value, F.lit(f'"{name}"'))
        copied = F.when(printed.isNull(), hidden).otherwise(~text_itself & F.col(value).rlike(_ODD_NUMBER) & ~endless)
        return F.when(copied, F.coalesce(_exact_text(F.col(value), name), printed)).otherwise(printed)

    return df.withColumns({column: text(column, name) for column, name in fields.items()})


def characters(text: Column, v: Column) -> Column:
    """The characters of a JSON string, given its JSON text and variant; NULL for any other value."""
    return F.when(F.startswith(text, F.lit('"')), F.try_variant_get(v, "$", "string"))


def is_json_string(v: Column) -> Column:
    """True when the variant holds a JSON string."""
    return F.schema_of_variant(v) == "STRING"


def string_value(v: Column) -> Column:
    """The characters of a JSON string variant; NULL for any other JSON type."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def signed_int(s: Column, type_name: str = "int") -> Column:
    """Integer from text of an optional sign and ASCII digits within `type_name`; else NULL."""
    return F.when(s.rlike(SIGNED_DIGITS), s.try_cast(type_name))


def json_type(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(F.startswith(t, F.lit("OBJECT")), F.lit("object"))
        .when(F.startswith(t, F.lit("ARRAY")), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def canonical(text: Column | str) -> Column:
    """JSON text in one form for equal values: sorted names, and numbers by value (``10``, ``10.0`` and ``1e1`` agree)."""
    text = _col(text)
    plain = F.coalesce(F.to_json(F.try_parse_json(text)), text)
    tokens = F.regexp_extract_all(plain, F.lit(f'{_STRING}|{_NUMBER}|[^"0-9-]+'), F.lit(0))

    def by_value(token: Column) -> Column:
        number = token.try_cast("double")
        whole = (number == F.floor(number)) & (F.abs(number) < 1e37)
        return F.when(token.rlike("^-?[0-9].*[.E]"), F.when(whole, number.cast("decimal(38,0)").cast("string"))
                      .otherwise(number.cast("string"))).otherwise(token)

    return F.when(plain.rlike(r"[0-9]\.[0-9]|[0-9]E"), F.array_join(F.transform(tokens, by_value), "")).otherwise(plain)
