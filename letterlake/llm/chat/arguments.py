"""Validate JSON arguments against JSON Schemas compiled into column expressions."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from letterlake.llm.columns import let

# For each JSON type, a regex matching the prefix of the corresponding Spark variant type name.
SPARK_TYPE_PATTERNS = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
}

# Range and length keywords, each with the JSON type it applies to and its comparison operator.
BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
CHECKED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *BOUND_KEYWORDS,
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json(text: Column) -> Column:
    """Parse text as a variant, which serialises with sorted keys. Return null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is also parsed in an
    array with its own hash appended as a sentinel, which must come back as the second element.
    """
    sentinel = F.md5(text)
    with_sentinel = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(with_sentinel, "$[1]", "string") == sentinel,
        F.try_parse_json(text),
    )


def schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a message such as `$.query: type` for each keyword a variant violates. A missing (null) value has none.

    Keywords outside `CHECKED_KEYWORDS` and `ANNOTATION_KEYWORDS` raise ValueError, so no constraint is silently ignored.
    """
    if unsupported := set(schema) - CHECKED_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(
            f"the schema at {path} uses unsupported keywords: {sorted(unsupported)}"
        )

    def validate(typed: Column) -> Column:
        violations = [
            F.when(~is_valid, f"{path}: {keyword}")
            for keyword, is_valid in _keyword_conditions(typed, schema)
        ]
        return F.concat(
            F.array_compact(F.array(*violations).cast("array<string>")),
            *_nested_violations(typed, schema, path),
        )

    typed_value = F.struct(
        value.alias("value"), F.schema_of_variant(value).alias("type")
    )
    return F.when(value.isNotNull(), let(typed_value, validate)).otherwise(F.array())


def _has_type(typed: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(typed, "number") & (typed["value"].try_cast("double") % 1 == 0)
    return typed["type"].rlike(SPARK_TYPE_PATTERNS[json_type])


def _cast_to_json_type(typed: Column, json_type: str) -> Column:
    """Cast the value to the Spark equivalent of `json_type`, or return null if it has a different type."""
    spark_types = {
        "object": "map<string, variant>",
        "array": "array<variant>",
        "number": "double",
    }
    return F.when(
        _has_type(typed, json_type),
        typed["value"].try_cast(spark_types.get(json_type, json_type)),
    )


def _keyword_conditions(typed: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield (keyword, is_valid) pairs. The condition is null if the keyword does not apply to the value's type."""
    if declared_types := schema.get("type"):
        allowed_types = (
            [declared_types] if isinstance(declared_types, str) else declared_types
        )
        yield "type", reduce(
            operator.or_, [_has_type(typed, json_type) for json_type in allowed_types]
        )
    if "enum" in schema:
        choices = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        yield "enum", F.to_json(typed["value"]).isin(choices)
    if "pattern" in schema:
        yield "pattern", _cast_to_json_type(typed, "string").rlike(schema["pattern"])
    for keyword, (json_type, compare) in BOUND_KEYWORDS.items():
        if keyword in schema:
            size_fn = {"number": F.positive, "string": F.length, "array": F.array_size}[
                json_type
            ]
            yield keyword, compare(
                size_fn(_cast_to_json_type(typed, json_type)), schema[keyword]
            )
    for name in schema.get("required", ()):
        yield f"required {name}", F.map_contains_key(
            _cast_to_json_type(typed, "object"), name
        )
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", F.array_size(
            _additional_properties(typed, schema)
        ) == 0


def _nested_violations(typed: Column, schema: Mapping, path: str) -> Iterator[Column]:
    def validate_elements(
        values: Column, subschema: Mapping, element_path: str
    ) -> Column:
        violations = F.flatten(
            F.transform(
                values, lambda item: schema_violations(item, subschema, element_path)
            )
        )
        return F.coalesce(F.array_distinct(violations), F.array())

    for name, subschema in schema.get("properties", {}).items():
        yield schema_violations(
            _cast_to_json_type(typed, "object")[name], subschema, f"{path}.{name}"
        )
    if isinstance(schema.get("additionalProperties"), Mapping):
        yield validate_elements(
            _additional_properties(typed, schema),
            schema["additionalProperties"],
            f"{path}.*",
        )
    if "items" in schema:
        yield validate_elements(
            _cast_to_json_type(typed, "array"), schema["items"], f"{path}[*]"
        )


def _additional_properties(typed: Column, schema: Mapping) -> Column:
    declared = list(schema.get("properties", {}))
    return F.map_values(
        F.map_filter(
            _cast_to_json_type(typed, "object"), lambda name, _: ~name.isin(declared)
        )
    )
