"""Column expressions over JSON text.

Raw records arrive as JSON text. Each line is parsed once into a VARIANT
(``try_parse_json``), and every field is then read from that binary value
with ``variant_get``: no second parse, no Python, and the JSON type of a
value (integer, string, object ...) stays visible, which the validity rules
need. The variant stores numbers as decimals of up to 38 digits; longer ones
are taken from the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers that a variant would round: over 38 digits, or many digits with an exponent.
LONG_NUMBER = r"\d[\d.]{38}|\d[\d.]{15,}[eE]"
# A JSON text falls into strings, numbers, names and single marks; white space between them is left out.
TOKENS = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+|[a-z]++|[\[\]{}:,]'
# Starts a string that stands for a number. As a control character it does not occur in names or texts.
NUMBER_MARK = r"\u0001"


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; null for empty, truncated or non-JSON text.

    Spark's parser stops at the end of the first value and ignores what
    follows, so the text is read as the first of two list elements: anything
    after it breaks the list or lengthens it.
    """
    listed = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))
    alone = F.transform(listed, lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "int") == 0) & F.variant_get(v, "$[2]", "variant").isNull(), F.variant_get(v, "$[0]", "variant")))
    return F.get(alone, F.lit(0))


def _with_quoted_numbers(text: Column) -> Column:
    """VARIANT of a JSON text in which every number is a marked string, so that none is rounded."""
    tokens = F.regexp_extract_all(text, F.lit(TOKENS), 0)
    quoted = F.transform(tokens, lambda t: F.when(t.rlike(r"^[-\d]"), F.concat(F.lit(f'"{NUMBER_MARK}'), t, F.lit('"'))).otherwise(t))
    return parse(F.array_join(quoted, ""))


def with_parsed(df: DataFrame, text_col: str, name: str = "v", exact: str | None = None) -> DataFrame:
    """Adds ``name``, the VARIANT of JSON column ``text_col``, computed once per row.

    With ``exact``, also a column of that name for ``compact`` and ``text``: null,
    unless the text has numbers that the variant would round.

    The value comes out of a one-element generator. A plain projection would
    let the optimizer push later filters below it and inline the parse into
    each predicate, parsing the same text once per condition (measured about
    three times slower); filters cannot be pushed below a generator.
    """
    text = F.col(text_col)
    if exact is None:
        return df.select("*", F.explode(F.array(parse(text))).alias(name))
    both = F.struct(parse(text).alias(name), F.when(text.rlike(LONG_NUMBER), _with_quoted_numbers(text)).alias(exact))
    return df.select("*", F.explode(F.array(both)).alias("_parsed")).select("*", "_parsed.*").drop("_parsed")


def looks_like_object(text: Column) -> Column:
    """True when the text starts with '{' (after JSON white space).

    Together with a successful parse this says the text is a JSON object,
    without computing the schema of the whole record.
    """
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def node(v: Column, path: str) -> Column:
    """The JSON value at ``path`` as a VARIANT; SQL null when absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """JSON type of the value at ``path``: 'BIGINT', 'STRING', 'OBJECT<...>', 'VOID' ..."""
    return F.schema_of_variant(node(v, path))


def is_integer(v: Column, path: str) -> Column:
    """True when the value is a JSON integer that fits a long."""
    return F.coalesce(kind(v, path) == F.lit("BIGINT"), F.lit(False))


def is_object(v: Column, path: str) -> Column:
    """True when the value is a JSON object (``{}`` included)."""
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))


def is_present(v: Column, path: str) -> Column:
    """True when the key exists and its value is not JSON null."""
    n = node(v, path)
    return n.isNotNull() & ~F.coalesce(F.is_variant_null(n), F.lit(True))


def text(v: Column, path: str, exact: Column | None = None) -> Column:
    """The value as text: strings unchanged, numbers as their decimal text, with ``exact`` in every digit."""
    found = F.try_variant_get(v, path, "string")
    return found if exact is None else F.when(exact.isNull(), found).otherwise(F.ltrim(F.try_variant_get(exact, path, "string"), F.lit("\x01")))


def as_long(v: Column, path: str) -> Column:
    """The value as a long; quoted numbers give their value, others null."""
    return F.try_variant_get(v, path, "long")


def as_double(v: Column, path: str) -> Column:
    """The value as a double; numeric text is accepted."""
    return F.try_variant_get(v, path, "double")


def as_money(v: Column, path: str) -> Column:
    """The value as decimal(16,2), quoted or bare; others null."""
    return F.try_variant_get(v, path, "decimal(16,2)")


def compact(v: Column, path: str, exact: Column) -> Column:
    """The value re-serialised as compact JSON text; its numbers keep every digit."""
    unquoted = F.regexp_replace(F.to_json(node(exact, path)), r'"\\u0001([^"]*+)"', "$1")
    return F.when(exact.isNull(), F.to_json(node(v, path))).otherwise(unquoted)


def elements(v: Column, path: str) -> Column:
    """The value as ``array<variant>``; null when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")
