"""Column expressions for inspecting JSON payloads without a schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

# By default, Spark's parser accepts single-quoted strings, which are not valid JSON.
STRICT_JSON = {"allowSingleQuotes": "false"}

_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+)"'

_PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?(?=[ ,}])"


def mask_json_values(payload: str, preserved_field: str) -> Column:
    """Mask a payload's simple string and number values with 0, except the value of `preserved_field`.

    Field names, types and well-formedness are preserved, so messages with the same layout yield the same string. Each
    match is anchored to the end of the previous one, so everything from the first unsupported token on is unchanged.
    """
    key_pattern = rf'(?!"{preserved_field}")"{_PLAIN_TEXT}" ?: ?'
    skip_pattern = (
        rf'"{preserved_field}" ?: ?"{_PLAIN_TEXT}"|{key_pattern}(?:null|true|false|\{{)'
    )
    prefix_pattern = (
        rf"\G([ {{}},]*+(?:(?:{skip_pattern})[ }},]*+){{0,20}}?{key_pattern})"
    )
    value_pattern = rf'(?:(?<quote>"){_PLAIN_TEXT}"|{_PLAIN_NUMBER})'
    return F.regexp_replace(
        F.col(payload).cast("string"),
        prefix_pattern + value_pattern,
        "$1${quote}0${quote}",
    )


def starts_with_object(payload: str) -> Column:
    """Check whether a payload starts with a complete JSON object, ignoring whitespace."""
    return F.from_json(
        F.col(payload).cast("string"), "map<string, string>", STRICT_JSON
    ).isNotNull()


def parse_top_level_fields(payload: str) -> Column:
    """Return the `name`, `json_type` and `text` of each top-level field in order, or null if there is no object.

    Duplicate keys are listed once per occurrence. `text` holds the value of a string and is null for other types.
    """

    def parse_entry(entry: Column) -> Column:
        value = entry["value"]
        is_string = value.startswith("s")
        json_type = (
            F.when(is_string, "string")
            .when(value.isNull(), "null")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("name"),
            json_type.alias("json_type"),
            F.when(is_string, F.substr(value, F.lit(2))).alias("text"),
        )

    return F.transform(
        F.map_entries(
            F.from_json(
                _tag_string_literals(payload), "map<string, string>", STRICT_JSON
            )
        ),
        parse_entry,
    )


def enforce_strict_types(record: Column, payload: str, schema: StructType) -> Column:
    """Null out values that Spark parsed too leniently, in a record parsed from a complete JSON object.

    For duplicate keys, Spark keeps the last value of a matching type rather than the last value. It also accepts
    strings other than "NaN", "Infinity" and "-Infinity" as doubles. This reparses the payload, so use it only on
    suspect records.
    """

    def validate(value: Column, raw_json: Column, dtype: DataType) -> Column:
        if isinstance(dtype, DoubleType):
            return F.when(raw_json.rlike(r'^(-?\d|["s]?(NaN|-?Infinity)"?$)'), value)
        if not isinstance(dtype, StructType):
            return value
        non_string_names = [
            field.name for field in dtype if not isinstance(field.dataType, StringType)
        ]
        raw_struct = F.from_json(
            raw_json,
            ", ".join(f"s{name} string" for name in non_string_names),
            STRICT_JSON,
        )

        def validate_fields(raw: Column) -> Column:
            fields = {
                name: validate(value[name], raw[f"s{name}"], dtype[name].dataType)
                for name in non_string_names
            }
            return F.struct(
                *(fields.get(name, value[name]).alias(name) for name in dtype.names)
            )

        return F.when(
            raw_json.rlike(r"^\s*\{"),
            F.transform(F.array(raw_struct), validate_fields)[0],
        )

    return validate(record, _tag_string_literals(payload), schema)


def _tag_string_literals(payload: str) -> Column:
    """Prefix every string in a payload with `s`. Otherwise Spark parses `1` and `"1"` to the same string."""
    return F.regexp_replace(F.col(payload).cast("string"), _STRING_LITERAL, '"s$1"')
