"""Strict JSON checks and value coercions expressed as built-in Spark columns.

Device payloads are validated with the rules of a strict JSON decoder:
exactly one value with only white space around it, the bare number tokens
``NaN``, ``Infinity`` and ``-Infinity`` allowed, the last of a repeated key
winning. Spark's JSON reader (Jackson) already rejects broken syntax; the
helpers here close the gaps where it is more lenient (text after the value,
``+INF``-style tokens, a leading byte-order mark) and read typed values out
of variant fields, so that no Python code runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Options for every JSON parse of untrusted text.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# JSON white space: space, tab, line feed, carriage return.
_JSON_WS = r"[ \t\n\r]"
# A complete JSON string literal, escapes included.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A lone scalar value, checked on text whose strings were already blanked.
_JSON_SCALAR = (
    r"(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    r'|true|false|null|NaN|Infinity|-Infinity|"")'
)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let variants of this session hold objects that repeat a key; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_skeleton(text: Column) -> Column:
    """``text`` with every string literal replaced by ``""`` and outer white space removed."""
    blanked = F.regexp_replace(text, _JSON_STRING, '""')
    return F.regexp_replace(blanked, rf"^{_JSON_WS}+|{_JSON_WS}+$", "")


def _single_container(skeleton: Column) -> Column:
    """True when the skeleton is one bracketed value: the first opening bracket
    closes at the very last character, so nothing follows the value."""
    brackets = F.regexp_replace(skeleton, r"[^\[\]{}]", "")
    depth_walk = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closes")),
        lambda acc, c: F.struct(
            (acc["depth"] + F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0)).alias(
                "depth"
            ),
            (
                acc["closes"]
                + F.when(
                    c.isin("}", "]") & (acc["depth"] == 1),
                    1,
                ).otherwise(0)
            ).alias("closes"),
        ),
    )
    walked = (depth_walk["depth"] == 0) & (depth_walk["closes"] == 1)
    # Objects and lists whose members hold no further nesting are decided by
    # a regular expression; only deeper nesting pays for the bracket walk.
    flat = brackets.rlike(r"^(?:\{(?:\[\]|\{\})*+\}|\[(?:\[\]|\{\})*+\])$")
    return (
        skeleton.rlike(r"^[\[{]")
        & skeleton.rlike(r"[\]}]$")
        & F.when(flat, F.lit(True)).otherwise(walked)
    )


def strict_json_shape(text: Column, skeleton: Column | None = None) -> Column:
    """True when ``text`` holds at most one JSON value and no token a strict
    decoder refuses but Jackson accepts (``+1``, ``+Infinity``, ``INF``, BOM).

    Syntax errors inside the value are left to Spark's JSON reader; callers
    combine this with a successful parse. Pass ``skeleton`` when it is already
    a column, so the string-blanking regex runs once per row.
    """
    if skeleton is None:
        skeleton = json_skeleton(text)
    lenient_tokens = skeleton.rlike(r"INF|(^|[^eE])\+")
    one_value = _single_container(skeleton) | skeleton.rlike(rf"^{_JSON_SCALAR}$")
    return (~text.startswith("\ufeff")) & (~lenient_tokens) & one_value


def variant_json(v: Column) -> Column:
    """Compact JSON text of a variant field; null when the field is absent.

    Its first character tells the JSON type: '"' string, 't'/'f' boolean,
    'n' null, '[' list, '{' object, anything else a number. Non-finite
    numbers are written as the quoted strings "NaN", "Infinity" and
    "-Infinity"; the enrichment rules read those exactly as the numbers (a
    truthy id or time whose text is NaN/Infinity, a measure converting to
    the same double), so the shortcut is safe there.
    """
    return F.to_json(v)


def _kind(v_json: Column) -> Column:
    return F.substring(v_json, 1, 1)


def _is_number(v_json: Column) -> Column:
    return ~_kind(v_json).isin('"', "t", "f", "n", "[", "{")


def variant_is_falsy(v: Column, v_json: Column) -> Column:
    """True when a JSON field is absent or falsy: null, false, a zero number,
    an empty string, an empty list or an empty object."""
    zero = _is_number(v_json) & (F.try_variant_get(v, "$", "double") == F.lit(0.0))
    return F.coalesce(
        v.isNull() | v_json.isin("null", "false", '""', "[]", "{}") | zero,
        F.lit(True),
    )


def variant_as_text(v: Column, v_json: Column, raw_json: Column | None = None) -> Column:
    """A JSON field as text: strings as written, any other value as its JSON text.

    Numbers, lists and objects use ``raw_json`` when given: the field's compact
    text as parsed, which keeps all digits of an integer, tells ``12.0`` from
    ``12`` and keeps the order of object keys. The variant's own JSON text,
    used without it, does none of these.
    """
    kind = _kind(v_json)
    text = F.when(kind == '"', F.variant_get(v, "$", "string"))
    if raw_json is not None:
        text = text.when(kind.isin("[", "{") | _is_number(v_json), raw_json)
    return text.otherwise(v_json)


def json_value_is_valid(text: Column) -> Column:
    """True when ``text`` parses as one JSON value of any type.

    The text is wrapped in brackets and read as a list of raw values, so
    scalars and lists are checked by the same parser and repeated keys in
    nested objects are accepted. Trailing text is left to
    :func:`strict_json_shape`.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS).isNotNull()


# Characters a decimal-to-float conversion strips around a number.
_FLOAT_WS = r"[\s\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
def _decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII character with a decimal digit value, and that digit.

    Decimal-to-float conversion reads any Unicode decimal digit (for example
    Arabic-Indic or full-width digits) as its value; the map is derived from
    the Unicode database rather than listed.
    """
    import sys
    import unicodedata

    source, target = [], []
    for code in range(128, sys.maxunicode + 1):
        value = unicodedata.decimal(chr(code), None)
        if value is not None:
            source.append(chr(code))
            target.append(str(value))
    return "".join(source), "".join(target)


_OTHER_DIGITS, _ASCII_DIGITS = _decimal_digit_map()
# Digits with single underscores between them. Possessive, so that the length
# of a number never costs stack.
_DIGITS = r"\p{Nd}++(?:_\p{Nd}++)*+"
# A decimal or exponent literal, or nan / inf / infinity in any case.
FLOAT_LITERAL = (
    rf"^{_FLOAT_WS}*[+-]?(?:(?:(?:{_DIGITS})?\.{_DIGITS}|{_DIGITS}\.?)(?:[eE][+-]?{_DIGITS})?"
    rf"|(?i:inf|infinity|nan)){_FLOAT_WS}*$"
)


def float_from_text(s: Column) -> Column:
    """Convert a decimal or exponent literal to double; null for any other text.

    Accepts surrounding white space, a sign, underscores between digits and
    ``nan``/``inf``/``infinity`` in any case.
    """
    ascii_digits = F.translate(s, _OTHER_DIGITS, _ASCII_DIGITS)
    core = F.lower(F.regexp_replace(ascii_digits, rf"^{_FLOAT_WS}+|{_FLOAT_WS}+$", ""))
    unsigned = F.regexp_replace(core, r"^[+-]", "")
    negative = core.startswith("-")
    special = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(unsigned.isin("inf", "infinity"), F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    numeric = F.regexp_replace(core, "_", "").try_cast("double")
    return F.when(s.rlike(FLOAT_LITERAL), F.coalesce(special, numeric))


def variant_measure(v: Column, v_json: Column) -> Column:
    """A measure field as double under the enrichment rules.

    Absent gives 0.0; numbers convert; ``true``/``false`` give 1.0/0.0; a
    string converts when it is a float literal. Null, lists, objects and other
    strings give null, which marks the message as carrying a bad measure.
    """
    kind = _kind(v_json)
    return (
        F.when(v.isNull(), F.lit(0.0))
        .when(kind == "t", F.lit(1.0))
        .when(kind == "f", F.lit(0.0))
        .when(kind == '"', float_from_text(F.variant_get(v, "$", "string")))
        .when(_is_number(v_json), F.try_variant_get(v, "$", "double"))
    )
