"""JSON text helpers.

``try_parse_json`` yields null for malformed text and for objects that repeat a
key, but stops at the end of the first value.  A text is therefore parsed as the
first element of an array that ends with the text's hash: the hash is found in
second place only when the text is one whole value.  The canonical form used for
event identity is ``to_json`` of the variant: keys sorted, spacing removed,
numbers normalised, so two texts of the same JSON value compare equal.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space: space, tab, LF, CR.
_JSON_SPACE = "^[ \t\r\n]+"
# A number with an exponent, at a place where JSON has numbers.
_EXPONENT = r"(?:^|[:\[,\s])-?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]"
# Canonical JSON cut into strings, numbers and what is between them.
_TOKEN = r'("(?:[^"\\]|\\.)*+"|-?[0-9][0-9.E+-]*|[^"0-9-]+)'


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def parse_variant(text: Column) -> Column:
    """The value of a text that is one JSON value and nothing else, else null."""
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return _once(listed, lambda both: F.when(F.try_variant_get(both, "$[1]", "long") == mark,
                                             F.try_variant_get(both, "$[0]", "variant")))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object without repeated keys."""
    return (F.regexp_replace(text, _JSON_SPACE, "").startswith("{")
            & parse_variant(text).isNotNull())


def json_kind(text: Column) -> Column:
    """'object', 'other' (valid JSON of another kind) or 'malformed'."""
    v = parse_variant(text)
    lead = F.substring(F.regexp_replace(text, _JSON_SPACE, ""), 1, 1)
    return (F.when(v.isNull(), F.lit("malformed"))
            .when(lead == "{", F.lit("object"))
            .otherwise(F.lit("other")))


def _plain_number(number: Column) -> Column:
    """A number without exponent and trailing zeros, if 38 digits can hold its value."""
    same = number.cast("double")
    exact = [F.when(wide.cast("double") == same, F.regexp_replace(wide.cast("string"), tail, ""))
             for wide, tail in ((number.try_cast("decimal(38,18)"), r"\.?0+$"), (number.try_cast("decimal(38,0)"), "$"))]
    return F.coalesce(*exact, number)


def canonical_json(text: Column) -> Column:
    """Key-order and spacing independent text of a JSON value; null if invalid."""
    canon = F.to_json(parse_variant(text))
    rewritten = F.array_join(F.transform(F.regexp_extract_all(canon, F.lit(_TOKEN)), lambda token: F.when(
        token.rlike("^-?[0-9].*[.E]"), _plain_number(token)).otherwise(token)), "")
    return F.when(text.rlike(_EXPONENT), rewritten).otherwise(canon)


def event_identity(source: Column, raw_json: Column) -> Column:
    """32-byte identity of an event: SHA-256 of its source and canonical JSON.

    Falls back to the raw text when it is not valid JSON so such rows still
    compare by exact content.  Numbers with more digits than the parser keeps
    are told apart by their digits.
    """
    canon = F.coalesce(canonical_json(raw_json), F.concat(F.lit("\u0000raw:"), raw_json))
    long_numbers = F.array_sort(F.regexp_extract_all(raw_json, F.lit("([0-9.]{39,})")))
    return F.unhex(F.sha2(F.concat_ws("\u0001", F.coalesce(source, F.lit("\u0000")), canon, long_numbers), 256))


def is_blank(text: Column) -> Column:
    """Only spaces, tabs, CR and LF (or empty)."""
    return F.regexp_replace(text, "[ \t\r\n]", "") == ""
