"""Strict JSON parsing with built-in expressions.

Spark's parsers stop at the end of the first value and ignore any trailing text. To detect it, each document is
wrapped in a two-element array whose second element is a checksum: the document's own hash, which the document
cannot contain. The parsed checksum only matches if the document is exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from meteolake.schemas import STRING, schema_of

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_PATTERN = rf'{_STRING_PATTERN}|[^"\[\]{{}}]++'
# Values nested up to two levels deep match in one step; for deeper values, the outer brackets become separate tokens.
_NESTED_PATTERN = (
    rf"[\[{{](?:{_FLAT_PATTERN}|[\[{{](?:{_FLAT_PATTERN})*+[\]}}])*+[\]}}]"
)
_TOKEN_PATTERN = (
    rf'(?:{_STRING_PATTERN}|[^"\[\]{{}},]++|{_NESTED_PATTERN})++|[\[\]{{}},]'
)
_JSON_WHITESPACE = " \t\n\r"
# Safe as a delimiter because strict JSON cannot contain this character unescaped.
_SEPARATOR = "\x01"


def _wrap_with_checksum(text: Column) -> Column:
    return F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(',{"_seal":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]}"),
    )


def parse_value(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one strict JSON value."""
    parsed = F.try_parse_json(_wrap_with_checksum(text))
    checksum_matches = F.try_variant_get(
        parsed, "$.pair[1]._seal", "bigint"
    ) == F.xxhash64(text)
    return F.when(checksum_matches, F.try_variant_get(parsed, "$.pair[0]", "variant"))


def split_members(document: Column) -> Column:
    """Split a valid JSON object into its top-level members, each as raw `"key": value` text.

    Values are not converted, so numbers of any size and all escape sequences are preserved exactly.
    """

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        token_text = F.when((token == ",") & (acc["depth"] == 0), _SEPARATOR).otherwise(
            F.btrim(token, F.lit(_JSON_WHITESPACE))
        )
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], token_text).alias("text")
        )

    tokens = F.regexp_extract_all(
        F.regexp_extract(document, r"(?s)\{\s*+(.*)\}", 1), F.lit(_TOKEN_PATTERN), 0
    )
    delimited = F.aggregate(
        tokens, F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")), append_token
    )["text"]
    return F.array_remove(F.split(delimited, _SEPARATOR), "")


def member_key(member: Column) -> Column:
    """Extract the unescaped key from a member returned by `split_members`."""
    quoted_key = F.regexp_extract(member, _STRING_PATTERN, 0)
    return F.when(
        quoted_key.contains("\\"), F.parse_json(quoted_key).cast("string")
    ).otherwise(F.btrim(quoted_key, F.lit('"')))


def member_value(member: Column) -> Column:
    """Extract the value, as JSON text, from a member returned by `split_members`."""
    return F.regexp_replace(member, rf"\A{_STRING_PATTERN}\s*:\s*", "")


def join_members(members: Column) -> Column:
    """Join members into a JSON object. This is the inverse of `split_members`."""
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def parse_with_schema(text: Column, schema: StructType) -> Column:
    """Parse the `schema` fields of a JSON object, returning null for invalid input or any type mismatch.

    This skips keys outside the schema and is by far the fastest parser, but it cannot distinguish malformed JSON
    from a valid document with a type mismatch, such as a quoted number.
    """
    # Any value can be read as a string, so a document with its own `_seal` key still parses.
    element_schema = StructType([*schema, StructField("_seal", STRING)])
    parsed = F.from_json(
        _wrap_with_checksum(text),
        schema_of(pair=ArrayType(element_schema), fault=STRING),
        _STRICT_OPTIONS,
    )
    is_valid = parsed["fault"].isNull() & (
        F.get(parsed["pair"], 1)["_seal"] == F.xxhash64(text).cast("string")
    )
    return F.when(is_valid, F.get(parsed["pair"], 0))


def parse_as_strings(text: Column, schema: StructType) -> Column:
    """Parse the `schema` fields of a JSON object with leaf values as strings, returning null for any other input.

    A field with the wrong structure, such as a number instead of an object, is null and does not affect the others.
    """
    return parse_value(text).try_cast(schema)


def json_number(value: Column) -> Column:
    """The text of a variant that is a JSON number; null for any other value, quoted numbers included."""
    text = F.to_json(value)
    return F.when(text.rlike(r"\A-?\d"), text)


def upsert_member(document: Column, key: str, value: Column) -> Column:
    """Set a top-level key to a string in a valid, non-empty JSON object, replacing any existing value.

    If the key cannot be in the document, even in escaped form, it is prepended without parsing the document.
    """
    new_member = F.btrim(F.to_json(F.create_map(F.lit(key), value)), F.lit("{}"))
    prepended = F.concat(
        F.lit("{"),
        new_member,
        F.lit(","),
        F.substr(document, F.instr(document, "{") + 1),
    )
    other_members = F.filter(
        split_members(document), lambda member: member_key(member) != key
    )
    is_key_absent = ~document.contains(key) & ~document.contains("\\")
    return F.when(is_key_absent, prepended).otherwise(
        join_members(F.array_prepend(other_members, new_member))
    )
