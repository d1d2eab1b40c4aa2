"""Strict parsing of external JSON. For duplicate keys, the first value is used."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object_or_null(text: Column) -> Column:
    """Return the text if it is exactly one complete JSON object, otherwise null.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array, followed by its own hash as a sentinel. The
    sentinel is the second element only if nothing else follows the object.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    is_complete = (
        F.get(F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )
    return F.when(is_complete & text.rlike(r"\A\s*\{"), text)


def extract_json_string(document: Column, path: str) -> Column:
    """Extract the string at `path` from a document validated by `json_object_or_null`.

    Return null if the value is missing or is not a string.
    """
    # A single match is returned unquoted, so a number would pass as a string. Duplicating the
    # document yields two matches, which are returned as a JSON array with quotes intact.
    duplicated_json = F.concat(F.lit("["), document, F.lit(","), document, F.lit("]"))
    matches = F.get_json_object(duplicated_json, "$[*]" + path.removeprefix("$"))
    return F.when(matches.startswith('["'), F.get_json_object(matches, "$[0]"))
