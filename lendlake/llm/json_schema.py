"""Validate JSON against a JSON Schema, where both are variant columns.

Supports the keywords used in tool definitions: ``type``, ``enum``, ``minimum``, ``maximum``,
``required``, ``properties``, ``additionalProperties`` and ``items``. Others are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DEPTH = 4
_OBJECT = "map<string,variant>"
_ARRAY = "array<variant>"


def find_schema_errors(
    value: Column, schema: Column, max_depth: int = MAX_DEPTH
) -> Column:
    """What is wrong, as an array of texts like ``$.city: wrong type``.

    A value that has a schema more than ``max_depth`` levels down is reported, never passed unseen.
    """
    return _validate_value(value, schema, F.lit("$"), max_depth)


def _validate_value(
    value: Column, schema: Column, path: Column, remaining_depth: int
) -> Column:
    def get_keyword(name: str, data_type: str) -> Column:
        return F.try_variant_get(schema, f"$.{name}", data_type)

    def error_when(condition: Column, message: str) -> Column:
        return F.when(condition, F.concat(path, F.lit(f": {message}")))

    types = _infer_json_types(value)
    number = F.when(
        F.array_contains(types, "number"), F.try_variant_get(value, "$", "double")
    )
    allowed_types = F.coalesce(
        get_keyword("type", "array<string>"), F.array(get_keyword("type", "string"))
    )
    enum_values = F.transform(get_keyword("enum", _ARRAY), _to_json_text)
    value_errors = F.array(
        error_when(F.to_json(schema) == "false", "not allowed"),
        error_when(~F.arrays_overlap(allowed_types, types), "wrong type"),
        error_when(
            ~F.array_contains(enum_values, _to_json_text(value)),
            "not among the choices",
        ),
        error_when(number < get_keyword("minimum", "double"), "too small"),
        error_when(number > get_keyword("maximum", "double"), "too large"),
    )
    properties = F.try_variant_get(value, "$", _OBJECT)
    required_errors = F.transform(
        F.array_except(
            get_keyword("required", "array<string>"), F.map_keys(properties)
        ),
        lambda name: F.concat(path, F.lit("."), name, F.lit(": missing")),
    )

    def build_child(
        child_value: Column, child_schema: Column, path_suffix: Column
    ) -> Column:
        child_path = F.concat(path, path_suffix)
        return F.struct(
            child_value.alias("value"),
            child_schema.alias("schema"),
            child_path.alias("path"),
        )

    def build_property_child(entry: Column) -> Column:
        declared_schema = F.try_element_at(
            get_keyword("properties", _OBJECT), entry["key"]
        )
        additional_schema = get_keyword("additionalProperties", "variant")
        path_suffix = F.concat(F.lit("."), entry["key"])
        return build_child(
            entry["value"], F.coalesce(declared_schema, additional_schema), path_suffix
        )

    def build_item_child(item: Column, index: Column) -> Column:
        return build_child(
            item, get_keyword("items", "variant"), F.format_string("[%d]", index)
        )

    def validate_child(child: Column) -> Column:
        if remaining_depth:
            return _validate_value(
                child["value"], child["schema"], child["path"], remaining_depth - 1
            )
        return F.array(F.concat(child["path"], F.lit(": nested too deeply to check")))

    children = F.coalesce(
        F.transform(F.map_entries(properties), build_property_child),
        F.transform(F.try_variant_get(value, "$", _ARRAY), build_item_child),
    )
    child_errors = F.transform(
        F.filter(children, lambda child: child["schema"].isNotNull()), validate_child
    )
    return F.array_compact(
        F.flatten(
            F.array_compact(
                F.array(value_errors, required_errors, F.flatten(child_errors))
            )
        )
    )


def _to_json_text(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _infer_json_types(value: Column) -> Column:
    """Infer a value's JSON Schema types from the first character of its JSON text."""
    first_char = F.left(_to_json_text(value), F.lit(1))
    is_integer = F.try_variant_get(value, "$", "double") % 1 == 0
    return (
        F.when(first_char == "{", F.lit(["object"]))
        .when(first_char == "[", F.lit(["array"]))
        .when(first_char == '"', F.lit(["string"]))
        .when(first_char == "n", F.lit(["null"]))
        .when(first_char.isin("t", "f"), F.lit(["boolean"]))
        .when(is_integer, F.lit(["integer", "number"]))
        .otherwise(F.lit(["number"]))
    )
