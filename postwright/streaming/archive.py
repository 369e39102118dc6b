"""A typed archive of landed posts whose schema grows with the logs.

Every member of every line gets a column of its own: nested objects are
followed down to their members, and a member that appears with several JSON
types gets one column for each.  A quoted id therefore never changes the ids of other lines, integers stay
exact, and a new field only adds a column: files written before are never
touched, and read as null there.

The fields found so far are a small table beside the archive.  Each micro-batch
adds those that it brings first, and a restarted stream goes on from the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, NullType, StringType, StructType

from postwright.functions.json import accept_repeated_members, member, variant_type
from postwright.operators.tracking import VARIANT, with_variant
from postwright.sources.landing import if_present, read_landing_stream

BIGINT, STRING, BOOLEAN = "BIGINT", "STRING", "BOOLEAN"
INTEGER = "DECIMAL(38,0)"  # integers beyond 64 bits
OTHER = "VARIANT"  # arrays, fractions, and objects where other lines have something else
KEYS = ["delivery_id", "run_id", "arrived_at"]
FIELD_SCHEMA = "name STRING, path ARRAY<STRING>, kind STRING, batch_id BIGINT"


@dataclass(frozen=True)
class Field:
    name: str
    path: tuple[str, ...]
    kind: str


def step(name: str) -> str | None:
    """One member in a JSON path, or None if no path can name it."""
    if name and not re.search(r"[.\[]", name):
        return f".{name}"
    quote = next((q for q in "'\"" if q not in name), None)
    return f"[{quote}{name}{quote}]" if name and quote and "?" not in name else None


def json_path(names: Sequence[str]) -> str:
    return "$" + "".join(filter(None, map(step, names)))


def kind_of(x: Column) -> Column:
    """In which kind of column a VARIANT belongs; null for JSON null and what is absent."""
    t = variant_type(x)
    wide = F.abs(F.try_variant_get(x, "$", INTEGER)) > F.lit(2 ** 63 - 1)
    return (F.when(t.isin(BIGINT, STRING, BOOLEAN), t).when(t.startswith("DECIMAL") & t.endswith(",0)") & wide, INTEGER)
            .when(t != "VOID", OTHER))


def value_of(x: Column, kind: str) -> Column:
    """A VARIANT's value if it belongs in a column of ``kind``, else null."""
    return F.when(kind_of(x) == kind, x if kind == OTHER else F.try_variant_get(x, "$", kind))


def leaves(schema: DataType, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Paths that hold no further members, with their types."""
    if isinstance(schema, StructType) and schema.fields and all(step(f.name) for f in schema):
        for f in schema:
            yield from leaves(f.dataType, (*path, f.name))
    else:
        yield path, schema


def fields_of(posts: DataFrame) -> set[tuple[tuple[str, ...], str]]:
    """(path, kind) of all members in parsed posts.

    The merged schema tells most kinds.  Where it had to bring different types together, a second pass asks for each of them.
    """
    merged = posts.agg(F.schema_of_variant_agg(F.col(VARIANT))).first()[0]
    columns = re.fullmatch(r"OBJECT<(.+)>", merged or "")
    if not columns:
        return set()
    plain = {LongType: BIGINT, StringType: STRING, BooleanType: BOOLEAN, ArrayType: OTHER}
    found, mixed = set(), []
    for path, kind in leaves(StructType.fromDDL(re.sub(r"\bOBJECT<", "STRUCT<", columns[1]))):
        if type(kind) in plain:
            found.add((path, plain[type(kind)]))
        elif not isinstance(kind, NullType):
            mixed.append(path)
    if mixed:
        kinds = posts.agg(*[F.collect_set(kind_of(member(F.col(VARIANT), json_path(p)))) for p in mixed]).first()
        found |= {(path, kind) for path, of_path in zip(mixed, kinds, strict=True) for kind in of_path}
    return found


def read_fields(spark: SparkSession, root: str, before: int | None = None) -> list[Field]:
    """The archive's fields in the order in which they were found, all or those from before a batch."""
    rows = if_present(lambda: spark.read.schema(FIELD_SCHEMA).json(f"{root}/fields"))
    if rows is None:
        return []
    rows = rows if before is None else rows.where(F.col("batch_id") < before)
    return sorted((Field(r["name"], tuple(r["path"]), r["kind"]) for r in rows.collect()), key=lambda f: int(f.name[1:]))


def archive_batch(lines: DataFrame, batch_id: int, root: str) -> None:
    """Write one batch of landed lines with a column for each member; a replay writes the same again."""
    spark = lines.sparkSession
    posts = with_variant(lines).persist()
    try:
        known = read_fields(spark, root, before=batch_id)
        new = sorted(fields_of(posts) - {(f.path, f.kind) for f in known})
        fields = known + [Field(f"f{len(known) + i}", path, kind) for i, (path, kind) in enumerate(new)]
        rows = [(f.name, list(f.path), f.kind) for f in fields[len(known):]]
        (spark.createDataFrame(rows, "name STRING, path ARRAY<STRING>, kind STRING").coalesce(1)
         .write.mode("overwrite").json(f"{root}/fields/batch_id={batch_id}"))
        columns = [value_of(member(F.col(VARIANT), json_path(f.path)), f.kind).alias(f.name) for f in fields]
        posts.select(*KEYS, *columns).write.mode("overwrite").parquet(f"{root}/posts/batch_id={batch_id}")
    finally:
        posts.unpersist()


def start_archive(spark: SparkSession, landing_path: str, root: str, trigger: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Archive landed lines under ``root`` as they appear, each once; its checkpoint is kept there too."""
    accept_repeated_members(spark)
    lines = read_landing_stream(spark, landing_path, max_files_per_trigger).select(*KEYS, "value")
    w = (lines.writeStream.foreachBatch(lambda batch, batch_id: archive_batch(batch, batch_id, root))
         .option("checkpointLocation", f"{root}/_checkpoint"))
    return (w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)).start()


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive: delivery_id, run_id, arrived_at and the columns that ``read_fields`` lists."""
    columns = [f"{f.name} {f.kind}" for f in read_fields(spark, root)]
    schema = ", ".join(["delivery_id BIGINT, run_id BIGINT, arrived_at TIMESTAMP", *columns])
    posts = if_present(lambda: spark.read.schema(schema).parquet(f"{root}/posts"))
    return spark.createDataFrame([], schema) if posts is None else posts.drop("batch_id")


def archived(fields: Sequence[Field], path: str, kind: str) -> Column:
    """The member at a dotted ``path`` as ``kind``, null where a line has none of that kind.

    It may lie in an object that was archived whole because other lines have something else there.
    """
    names = tuple(path.split("."))
    found = [F.col(f.name) for f in fields if (f.path, f.kind) == (names, kind)]
    if kind == INTEGER:
        found += [F.col(f.name).cast(INTEGER) for f in fields if (f.path, f.kind) == (names, BIGINT)]
    for f in fields:
        if f.kind == OTHER and len(f.path) < len(names) and f.path == names[:len(f.path)]:
            x = member(F.col(f.name), json_path(names[len(f.path):]))
            found += [value_of(x, k).cast(kind) if k != kind else value_of(x, k) for k in ([INTEGER, BIGINT] if kind == INTEGER else [kind])]
    return F.coalesce(*found, F.lit(None).cast(kind))
