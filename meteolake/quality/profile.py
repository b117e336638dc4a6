"""Field profiling for schemaless JSON documents."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.documents import with_parsed_fields
from meteolake.operators.keyed import combine
from meteolake.schemas import EMITTED_AT, PAYLOAD
from meteolake.session import register_module_by_value

register_module_by_value(__name__)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Matches either a key (group 1) or a string value (group 2 captures its opening quote).
_KEY_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}"'
# Matches everything since the previous match (group 1), followed by a number that is not inside a string.
_NEXT_NUMBER_PATTERN = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)[\d-][\d.eE+-]*+'

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def shape(document: Column) -> Column:
    """Normalise valid JSON text to its shape by emptying every string value and setting every number to 0."""
    return F.regexp_replace(
        F.regexp_replace(document, _KEY_OR_STRING, "$1$2$2"),
        _NEXT_NUMBER_PATTERN,
        r"$1\0",
    )


def typed_paths(shape_text: str) -> list[tuple[str, str]]:
    """Return the distinct (path, JSON type) pairs below the root of a document shape."""
    paths = set()
    stack = list(json.loads(shape_text).items())
    while stack:
        path, value = stack.pop()
        paths.add((path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return sorted(paths)


def profile_fields(raw: DataFrame) -> DataFrame:
    """Return the document count and the first and last emit times for each path and JSON type, at any depth.

    There are far fewer distinct shapes than documents, so documents are aggregated by shape in the JVM and only the
    distinct shapes are traversed in Python.
    """
    objects = with_parsed_fields(raw, PAYLOAD, ["city_id"]).filter("is_object")
    shapes = objects.groupBy(shape(F.col(PAYLOAD)).alias("shape")).agg(
        F.count("*").alias("documents"),
        F.min(EMITTED_AT).alias("first_seen"),
        F.max(EMITTED_AT).alias("last_seen"),
    )
    typed_paths_udf = F.udf(
        typed_paths, "array<struct<path: string, json_type: string>>", useArrow=True
    )
    fields = shapes.select(
        F.inline(typed_paths_udf("shape")), "documents", "first_seen", "last_seen"
    )
    return combine(
        fields,
        ["path", "json_type"],
        {"documents": F.sum, "first_seen": F.min, "last_seen": F.max},
    )
