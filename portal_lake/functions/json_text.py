"""Strict parsing of JSON text whose keys are not known in advance.

Each parsed value (a *cell*) is a nullable string: JSON strings are unquoted, JSON null becomes null, and
all other values become compact JSON text. Numbers keep their original formatting.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_ID = "end-of-text-7c41e0b9"
_SENTINEL_OBJECT = f'{{"id":"{_SENTINEL_ID}"}}'
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"

# Spark's parser reformats all numbers except plain integers, so encode them as marked strings before parsing.
_NUMBER_MARKER = "number-7c41e0b9:"
_SKIPPED_TOKENS = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d*+)(?![.eE\d]))*+'
_NEXT_NUMBER = rf"\G({_SKIPPED_TOKENS})(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}}\]])"
_MARKED_NUMBER = rf'"?{_NUMBER_MARKER}([^"]*+)"?'


def json_object(text: Column) -> Column:
    """Parse ``text`` into a map of top-level keys to cells. Return null unless it is exactly one JSON object."""

    def parse(marked_text: Column) -> Column:
        return let(
            _parse_strict(marked_text, "map<string,string>"), _last_value_per_key
        )

    return _parse_preserving_numbers(text, parse, _restore_numbers)


def json_objects(text: Column) -> Column:
    """Parse ``text`` into one map of cells per element. Return null unless it is exactly one JSON array of objects."""

    def validate_and_deduplicate_keys(objects: Column) -> Column:
        return F.when(
            F.forall(objects, lambda element: element.isNotNull()),
            F.transform(objects, _last_value_per_key),
        )

    def parse(marked_text: Column) -> Column:
        return let(
            _parse_strict(marked_text, "array<map<string,string>>"),
            validate_and_deduplicate_keys,
        )

    return _parse_preserving_numbers(
        text, parse, lambda objects: F.transform(objects, _restore_numbers)
    )


def parse_json_id(text: Column) -> Column:
    """Parse a JSON object as ``struct<id>``, validating it like :func:`json_object` without decoding other fields."""
    return _parse_strict(text, "struct<id:string>")


def json_members(text: Column) -> Column:
    """Return the key, JSON type and typed value of each top-level member of a valid JSON object."""
    # Cells do not distinguish the string "1" from the number 1, so prefix every string with a marker before parsing.
    marked_text = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    return F.transform(F.map_entries(json_object(marked_text)), _typed_member)


def _typed_member(entry: Column) -> Column:
    value = entry["value"]
    json_kind = (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    text = F.when(json_kind == "string", _strip_string_marker(value)).when(
        json_kind == "boolean", value
    )
    member_count = F.when(json_kind == "array", F.json_array_length(value)).when(
        json_kind == "object", F.size(F.array_distinct(F.json_object_keys(value)))
    )
    return F.struct(
        _strip_string_marker(entry["key"]).alias("field_key"),
        json_kind.alias("json_kind"),
        text.alias("text_value"),
        F.when(json_kind == "number", value.try_cast("double")).alias("number_value"),
        member_count.alias("member_count"),
    )


def _strip_string_marker(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))


def _parse_preserving_numbers(
    text: Column, parse: Callable[[Column], Column], restore: Callable[[Column], Column]
) -> Column:
    def parse_and_restore(marked_text: Column) -> Column:
        is_unchanged = F.octet_length(marked_text) == F.octet_length(text)
        return let(
            parse(marked_text),
            lambda parsed: F.when(is_unchanged, parsed).otherwise(restore(parsed)),
        )

    return let(
        F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"'),
        parse_and_restore,
    )


def _restore_numbers(cells: Column) -> Column:
    def strip_number_markers(_: Column, cell: Column) -> Column:
        return F.when(
            cell.contains(_NUMBER_MARKER), F.regexp_replace(cell, _MARKED_NUMBER, "$1")
        ).otherwise(cell)

    return F.transform_values(cells, strip_number_markers)


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null on any parse error.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    and followed by a sentinel that must be parsed as the second and last element.
    """
    is_array = data_type.startswith("array")
    sentinel = f"[{_SENTINEL_OBJECT}]" if is_array else _SENTINEL_OBJECT
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(f",{sentinel}]}}"))

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        last_item = F.get(F.get(items, 1), 0) if is_array else F.get(items, 1)
        is_valid = (
            parsed["corrupt"].isNull()
            & (F.size(items) == 2)
            & (last_item["id"] == _SENTINEL_ID)
        )
        return F.when(is_valid, F.get(items, 0))

    return let(
        F.from_json(
            wrapped, f"items array<{data_type}>, corrupt string", _STRICT_JSON_OPTIONS
        ),
        unwrap,
    )


def _last_value_per_key(cells: Column) -> Column:
    keys, size = F.map_keys(cells), F.size(cells)
    last_entries = F.filter(
        F.map_entries(cells),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, size), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == size, cells).otherwise(
        F.map_from_entries(last_entries)
    )
