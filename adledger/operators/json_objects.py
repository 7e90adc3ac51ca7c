"""Strict, single-pass parsing of JSON string columns."""

import secrets
from collections.abc import Iterable

from pyspark.sql import DataFrame

from adledger.functions.json_values import get_field, normalize_json_numbers
from adledger.functions.sql import pushdown_barrier
from adledger.session import set_default_conf

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'damage')"""

# Use a random field name so that input data cannot spoof the wrapper.
_SENTINEL = f"mark_{secrets.token_hex(8)}"


def _parse_with_sentinel(
    df: DataFrame,
    json_expr: str,
    data_type: str,
    sentinel_check: str,
    output_column: str,
) -> DataFrame:
    # Spark's parser ignores content after the first value and returns partial results for malformed
    # JSON. To detect both, wrap the input in an array with a trailing sentinel and require exactly
    # those two elements.
    wrapped_json = (
        f"""concat('{{"{_SENTINEL}":[', {json_expr}, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    schema = f"{_SENTINEL} array<{data_type}>, damage string"
    elements = f"_wrapper.{_SENTINEL}"
    is_well_formed = f"_wrapper.damage IS NULL AND size({elements}) = 2 AND {sentinel_check.format(f'{elements}[1]')}"
    # JSON allows duplicate keys in an object; the last value is used.
    set_default_conf(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true")
    return (
        df.selectExpr(
            "*",
            f"from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS}) AS _wrapper",
        )
        .selectExpr(
            "*",
            f"{pushdown_barrier(f'IF({is_well_formed}, {elements}[0], NULL)')} AS {output_column}",
        )
        .drop("_wrapper")
    )


def parse_object(
    df: DataFrame, json_expr: str, fields_ddl: str, output_column: str
) -> DataFrame:
    """Parse a single JSON object into a struct column of the given fields, or null if invalid."""
    return _parse_with_sentinel(
        df,
        json_expr,
        f"struct<{fields_ddl}, {_SENTINEL}: boolean>",
        "{}." + _SENTINEL,
        output_column,
    )


def parse_json(
    df: DataFrame, json_expr: str, data_type: str, output_column: str
) -> DataFrame:
    """Parse a single JSON value into a ``data_type`` column, or null if the parse or cast fails."""
    parsed = _parse_with_sentinel(
        df,
        json_expr,
        "variant",
        f"{get_field('{}', _SENTINEL)} IS NOT NULL",
        output_column,
    )
    return parsed.withColumn(output_column, parsed[output_column].try_cast(data_type))


def parse_fields(df: DataFrame, json_expr: str, paths: Iterable[str]) -> DataFrame:
    """Add a ``fields`` struct with a variant for each top-level field in the dotted ``paths``.

    The struct is null unless ``json_expr`` is a well-formed JSON object. Other fields are skipped
    without being deserialized. Field names are case-sensitive.
    """
    field_names = dict.fromkeys(path.partition(".")[0] for path in paths)
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    return parse_object(df, normalize_json_numbers(json_expr), fields_ddl, "fields")


def field_at(path: str) -> str:
    """Return a SQL expression for the value at one of the paths passed to :func:`parse_fields`."""
    root_field, _, nested_path = path.partition(".")
    return (
        get_field(f"fields.`{root_field}`", nested_path)
        if nested_path
        else f"fields.`{root_field}`"
    )
