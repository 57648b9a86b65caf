"""Bind records to their declared schema and type them, with validation.

A record follows the latest SCHEMA message of its stream at a smaller line number in its
delivery (file and landing time). Records before any such message are *undeclared*: they
map by clean field name onto the stream's declared columns and must convert exactly.

Distinct schema versions are collected to the driver: they grow with how often a source
changes its declaration, not with its records. Everything per record runs on the
executors as compiled Column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.evaluation import evaluated
from lakeload.functions.jsonvalues import as_object
from lakeload.functions.names import clean_name, clean_name_col
from lakeload.operators.jsonschema import Node, at_path, faults, merge_properties, parse_schema, relaxed, spark_type, typed
from lakeload.operators.ranges import latest_marker
from lakeload.sources.messages import DELIVERY, ORDER, records, schema_messages


@dataclass(frozen=True)
class SchemaVersion:
    schema_id: int
    schema_json: str
    node: Node
    key_properties: tuple[str, ...]


@dataclass(frozen=True)
class SchemaCatalog:
    """Declared schema versions per stream, in order of first appearance."""

    versions: dict[str, tuple[SchemaVersion, ...]]

    def table_node(self, stream: str) -> Node | None:
        vs = self.versions.get(stream)
        return merge_properties([v.node for v in vs]) if vs else None

    def columns(self, stream: str, numbers: str = "decimal") -> list[tuple[str, T.DataType]]:
        node = self.table_node(stream)
        return [(clean_name(p.name), spark_type(p, numbers)) for p in node.props] if node else []


def schema_id_col(schema_json: Column) -> Column:
    return F.xxhash64(schema_json)


def declared_schemas(env: DataFrame) -> DataFrame:
    """The distinct declared schemas of every stream (small, bounded), each with its first place."""
    sm = schema_messages(env).where(F.col("stream").isNotNull() & F.col("schema_json").isNotNull())
    return (sm.groupBy("stream", "schema_json")
              .agg(F.min(F.struct(*ORDER)).alias("first"),
                   F.min_by("schema_text", F.struct(*ORDER)).alias("schema_text"),
                   F.max_by("key_properties", F.struct(*ORDER)).alias("key_properties"))
              .withColumn("schema_id", schema_id_col(F.col("schema_json"))))


def collect_schemas(env: DataFrame) -> SchemaCatalog:
    """The catalog of all schemas that ``env`` declares."""
    return schema_catalog(declared_schemas(env).collect())


def schema_catalog(rows: list[Row]) -> SchemaCatalog:
    """The catalog of collected rows of :func:`declared_schemas`."""
    by_stream: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["first"]["landed_at"], r["first"]["feed"], r["first"]["line_no"])):
        by_stream.setdefault(r["stream"], []).append(
            SchemaVersion(r["schema_id"], r["schema_json"], parse_schema(r["schema_text"]),
                          tuple(r["key_properties"] or ())))
    return SchemaCatalog({k: tuple(v) for k, v in by_stream.items()})


def with_schema(env: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """RECORD messages with ``schema_id`` and ``schema_keys`` of the governing SCHEMA (NULL if none).

    Given the raw ``lines`` behind ``env``, the extent of each delivery is read without parsing them.
    """
    recs = records(env)
    markers = (schema_messages(env)
               .where(F.col("schema_json").isNotNull())
               .select(*DELIVERY, "stream", "line_no",
                       schema_id_col(F.col("schema_json")).alias("schema_id"),
                       F.coalesce("key_properties", F.array().cast("array<string>")).alias("schema_keys")))
    out = latest_marker(recs, markers, [*DELIVERY, "stream"], "line_no", ["schema_id", "schema_keys"],
                        prefix="schema", extent=lines)
    return out.drop("schema_pos", "schema_ord", "schema_next")


def _rules(catalog: SchemaCatalog, streams: list[str]) -> dict[str, dict[Node, Column]]:
    """Per top-level field, its distinct definitions and which records each one governs.

    Versions and streams that define a field alike share one definition, so plans grow with
    what differs, not with how often a schema was declared.
    """
    ids: dict[str, dict[Node, set[int]]] = {}
    bare: dict[tuple[str, Node], set[str]] = {}
    for s in streams:
        for v in catalog.versions[s]:
            for p in v.node.props or ():
                ids.setdefault(p.name, {}).setdefault(p, set()).add(v.schema_id)
        for p in catalog.table_node(s).props:
            bare.setdefault((p.name, p), set()).add(s)

    def governed(name: str, node: Node, schema_ids: set[int]) -> Column:
        declared = F.coalesce(F.col("schema_id").isin(*sorted(schema_ids)), F.lit(False))
        undeclared = bare.get((name, node))
        return declared | (F.col("schema_id").isNull() & F.col("stream").isin(*sorted(undeclared))) if undeclared else declared

    return {name: {node: governed(name, node, found) for node, found in nodes.items()} for name, nodes in ids.items()}


class _Checked:
    """Records with every declared value read once, their faults, and access to the values."""

    def __init__(self, recs: DataFrame, catalog: SchemaCatalog, streams: list[str]):
        self.rules = _rules(catalog, streams)
        # Only records without a schema are matched by clean name; for all others the map is NULL.
        entries = F.transform(F.map_entries(as_object(F.col("rec"))),
                              lambda e: F.struct(clean_name_col(e["key"]).alias("key"), e["value"].alias("value")))
        first = F.filter(entries, lambda e, i: F.array_position(entries["key"], e["key"]) == i + 1)
        df = evaluated(recs, {"_by_clean_name": F.when(F.col("schema_id").isNull(), F.map_from_entries(first))})
        self.columns: dict[tuple[str, ...], str] = {(name,): f"_v{i}" for i, name in enumerate(self.rules)}
        top = {c: F.coalesce(at_path(F.col("rec"), path), F.try_element_at("_by_clean_name", F.lit(clean_name(path[0]))))
               for path, c in self.columns.items()}
        df = evaluated(df, top) if top else df
        below = {}
        for path in sorted({path for name, nodes in self.rules.items() for node in nodes for path in _paths(node, (name,))}):
            self.columns[path] = f"_v{len(self.columns)}"
            below[self.columns[path]] = at_path(F.col(self.columns[path[:1]]), path[1:])
        df = evaluated(df, below) if below else df
        strict = F.col("schema_id").isNotNull()
        none = F.array().cast("array<string>")
        found = [F.when(governed, faults(node, self.value(name), name, strict)).otherwise(none)
                 for name, nodes in self.rules.items() for node, governed in nodes.items()]
        is_object = F.coalesce(F.schema_of_variant("rec").startswith("OBJECT"), F.lit(False))
        reasons = (F.when(~is_object, F.array(F.lit("record: type")))
                    .when(F.col("stream").isNull(), F.array(F.lit("stream: missing")))
                    .otherwise(F.array_sort(F.array_compact(F.concat(none, *found)))))
        self.df = evaluated(df, {"reasons": reasons}).withColumn("valid", F.size("reasons") == 0)

    def value(self, name: str):
        return lambda path: F.col(self.columns[(name, *path)])


def _paths(node: Node, path: tuple[str, ...]) -> list[tuple[str, ...]]:
    """The paths of all properties below a node, outside arrays."""
    return [q for p in node.props or () for q in [(*path, p.name), *_paths(p, (*path, p.name))]]


def stream_records(recs: DataFrame, catalog: SchemaCatalog, stream: str, numbers: str = "decimal") -> DataFrame:
    """Records of one stream, typed to its declared columns, with ``reasons`` and ``valid``.

    ``recs`` comes from :func:`with_schema`. The output keeps its columns and adds one column
    per declared field (clean names) plus ``reasons`` (sorted ``'path: kind'`` strings) and
    ``valid``.
    """
    table = catalog.table_node(stream)
    if table is None:
        raise ValueError(f"stream {stream!r} declares no schema")
    checked = _Checked(recs.where(F.col("stream") == stream), catalog, [stream])
    typed_cols = []
    for p in table.props:
        alike: dict[Node, Column] = {}
        for node, governed in checked.rules[p.name].items():
            alike[relaxed(node)] = alike[relaxed(node)] | governed if relaxed(node) in alike else governed
        values = [F.when(governed, typed(node, checked.value(p.name), numbers).try_cast(spark_type(p, numbers)))
                  for node, governed in alike.items()]
        typed_cols.append(F.coalesce(*values).alias(clean_name(p.name)))
    return checked.df.select(*recs.columns, *typed_cols, "reasons", "valid")


def validate_all(recs: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Every record checked against its own stream's rules. Adds ``reasons`` and ``valid``.

    Each stream is a pass of its own over ``recs``, which keeps the compiled code small, so
    ``recs`` should be stored. Records of a stream that declares no schema anywhere are valid
    when they are objects (their columns would be inferred); records without a stream are invalid.
    """
    declared = F.coalesce(F.col("stream").isin(*catalog.versions), F.lit(False)) if catalog.versions else F.lit(False)
    parts = [_Checked(recs.where(~declared), catalog, [])]
    parts += [_Checked(recs.where(F.col("stream") == s), catalog, [s]) for s in sorted(catalog.versions)]
    return reduce(DataFrame.unionByName, [p.df.select(*recs.columns, "reasons", "valid") for p in parts])
