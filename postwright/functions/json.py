"""Strict JSON inspection of raw lines, done JVM-side with Spark's variant type.

``try_parse_json`` turns a line into a VARIANT once; members are then read
by path with their exact JSON type, so a quoted number is never mistaken for
an integer and ids above 2^53 stay exact (no trip through a double).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Filters are pushed below projections by substituting column definitions
    into the predicate, so an expensive expression referenced by several
    predicates would be evaluated once per reference.  A one-element explode
    is a plan node the optimizer cannot see through: the value is computed
    once, and later expressions read the resulting column.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def parse_variant(line: Column) -> Column:
    """VARIANT of a line known to be one JSON value; null when it is not valid JSON."""
    return F.try_parse_json(line)


def with_single_value(df: DataFrame, name: str, line: Column, objects_only: bool = False) -> DataFrame:
    """Add ``name``: the VARIANT of a trimmed line that is exactly one JSON value (or object), else null.

    The parser stops after the first complete value and ignores the rest.  So
    the line is parsed as the first element of an array that ends in the line's
    own hash: unless that hash is the second and last element, the line was
    something else than one value.
    """
    mark = F.xxhash64(line)
    df = materialize(df, "_array", F.try_parse_json(F.concat(F.lit("["), line, F.lit("\n,"), mark.cast("string"), F.lit("]"))))
    array = F.col("_array")
    alone = (F.try_variant_get(array, "$[1]", "bigint") == mark) & F.try_variant_get(array, "$[2]", "variant").isNull()
    if objects_only:
        alone = is_object(line) & alone
    return materialize(df, name, F.when(alone, F.try_variant_get(array, "$[0]", "variant"))).drop("_array")


def accept_repeated_members(spark: SparkSession) -> None:
    """Let objects repeat a member name, as JSON does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_object(line: Column) -> Column:
    """The one JSON value that a trimmed line holds is an object."""
    return line.startswith("{")


def member(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` ($.a.b), SQL null when absent."""
    return F.variant_get(v, path, "variant")


def variant_type(x: Column) -> Column:
    """Spark's name for the JSON type of a VARIANT value.

    'VOID' for JSON null, 'BIGINT' for an integer within signed 64 bits,
    'DECIMAL(p,s)' or 'DOUBLE' for other numbers, 'STRING', 'BOOLEAN',
    'OBJECT<..>' and 'ARRAY<..>'; null when the value is absent.
    """
    return F.schema_of_variant(x)


def json_long(v: Column, path: str) -> Column:
    """The member as a BIGINT when it is a JSON integer within signed 64 bits."""
    x = member(v, path)
    return F.when(variant_type(x) == "BIGINT", F.try_variant_get(x, "$", "bigint"))


def json_string(v: Column, path: str) -> Column:
    """The member's decoded value when it is a JSON string, else null."""
    x = member(v, path)
    return F.when(variant_type(x) == "STRING", F.try_variant_get(x, "$", "string"))


def number_text(line: Column, name: str, v: Column) -> Column:
    """The characters of the number that the member ``name`` of the object ``v`` holds, as the line writes them."""
    value = F.try_variant_get(v, f"$.{name}", "double")
    written = F.regexp_extract_all(line, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    same = F.filter(written, lambda x: x.try_cast("double") == value)
    return F.coalesce(F.try_element_at(same, F.lit(-1)), F.try_variant_get(v, f"$.{name}", "string"))


def json_kind(x: Column, line: Column, name: Column) -> Column:
    """JSON type name of the member ``name`` of the object in ``line``, whose VARIANT is ``x``.

    One of array, boolean, integer, null, number, object and string.  A number
    written without fraction or exponent is an 'integer', whatever its size.
    """
    t = variant_type(x)
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t == "VOID", "null")
        .when(t == "BIGINT", "integer")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(F.from_json(line, "map<string,string>")[name].rlike("^-?[0-9]+$"), "integer")
        .otherwise("number")
    )


def epoch_millis(v: Column, path: str) -> Column:
    """Epoch milliseconds written either as a JSON integer or as a string of digits."""
    x = member(v, path)
    t = variant_type(x)
    s = F.try_variant_get(x, "$", "string")
    return (
        F.when(t == "BIGINT", F.try_variant_get(x, "$", "bigint"))
        .when((t == "STRING") & s.rlike("^[0-9]+$"), s.try_cast("bigint"))
    )
