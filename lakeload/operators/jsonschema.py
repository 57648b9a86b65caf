"""Declared JSON Schemas compiled to Spark column expressions.

A stream's SCHEMA message carries a JSON Schema. It is parsed once on the driver (schemas
are few; records are many) into a :class:`Node` tree, and compiled into two kinds of
Column expressions that run on the executors inside whole-stage code generation:

* :func:`faults` lists what is wrong with a record, one ``'path: kind'`` per faulty path
  (``missing``, ``null``, ``type``, ``enum``, ``format``). Nested paths join names with
  ``.``; array items add ``[]`` and an array path reports once.
* :func:`typed` extracts a value typed by the schema: integer → bigint, number →
  decimal(38,18), date-time → timestamp (UTC), date → date, objects with properties →
  struct in declaration order, objects without properties → map<string,string>,
  arrays → array of the item type.

Kinds are checked from the VARIANT value, never by whether a cast succeeds (VARIANT casts
are lenient: ``"12"`` casts to 12).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.jsonvalues import as_array, as_object, member, rfc3339_date, rfc3339_timestamp, variant_text

DECIMAL = T.DecimalType(38, 18)


@dataclass(frozen=True)
class Node:
    """One schema node: allowed JSON types, format, enum and children."""

    name: str | None
    types: tuple[str, ...] = ()
    fmt: str | None = None
    enum: tuple | None = None
    required: bool = False
    props: tuple["Node", ...] | None = None
    items: "Node | None" = None
    extra: tuple[str, ...] = field(default=())

    @property
    def nullable(self) -> bool:
        return not self.types or "null" in self.types

    @property
    def main_types(self) -> tuple[str, ...]:
        return tuple(t for t in self.types if t != "null")


_KNOWN = {"type", "properties", "required", "items", "enum", "format", "description",
          "title", "default", "additionalProperties", "$schema"}


def parse_schema(obj: dict | str, name: str | None = None, required: bool = False) -> Node:
    """Parse a JSON Schema object (or its JSON text) into a Node tree."""
    if isinstance(obj, str):
        obj = json.loads(obj)
    t = obj.get("type")
    types = (t,) if isinstance(t, str) else tuple(t or ())
    props = None
    if isinstance(obj.get("properties"), dict):
        req = set(obj.get("required") or ())
        props = tuple(parse_schema(v, k, k in req) for k, v in obj["properties"].items())
    items = parse_schema(obj["items"], None) if isinstance(obj.get("items"), dict) else None
    enum = tuple(obj["enum"]) if isinstance(obj.get("enum"), list) else None
    extra = tuple(sorted(k for k in obj if k not in _KNOWN))
    return Node(name, types, obj.get("format"), enum, required, props, items, extra)


def relaxed(node: Node) -> Node:
    """The conversion-only form of a schema: any value may be null or absent, no enums.

    Records that arrive without a schema are checked this way against the stream's
    declared columns: each present value must convert exactly to the column's type.
    """
    types = node.types if not node.types or "null" in node.types else node.types + ("null",)
    return replace(node, types=types, enum=None, required=False,
                   props=None if node.props is None else tuple(relaxed(p) for p in node.props),
                   items=None if node.items is None else relaxed(node.items))


def spark_type(node: Node, numbers: str = "decimal") -> T.DataType:
    """The Spark type a node's values load as."""
    main = node.main_types
    if len(main) != 1:
        return T.StringType()
    t = main[0]
    if t == "integer":
        return T.LongType()
    if t == "number":
        return T.DoubleType() if numbers == "double" else DECIMAL
    if t == "boolean":
        return T.BooleanType()
    if t == "string":
        if node.fmt == "date-time":
            return T.TimestampType()
        if node.fmt == "date":
            return T.DateType()
        return T.StringType()
    if t == "object":
        if node.props is None:
            return T.MapType(T.StringType(), T.StringType())
        return T.StructType([T.StructField(p.name, spark_type(p, numbers)) for p in node.props])
    if t == "array":
        return T.ArrayType(spark_type(node.items, numbers) if node.items else T.StringType())
    return T.StringType()


_SHAPES = {"integer": "BIGINT$", "number": "BIGINT$|DECIMAL|DOUBLE", "string": "STRING$", "boolean": "BOOLEAN$",
           "object": "OBJECT", "array": "ARRAY"}


def at_path(v: Column, path: tuple[str, ...]) -> Column:
    """The VARIANT member at a chain of object keys; NULL when any step is absent."""
    if all("'" not in k and "\\" not in k for k in path):
        return F.try_variant_get(v, "$" + "".join(f"['{k}']" for k in path), "variant") if path else v
    for k in path:
        v = member(as_object(v), k)
    return v


def _own_fault(node: Node, v: Column, strict: Column) -> Column:
    """The kind of fault of one value, or NULL; the common case, a good value, is decided first."""
    none = F.lit(None).cast("string")
    shape = F.schema_of_variant(v)
    main = node.main_types
    known = "|".join(_SHAPES[t] for t in main if t in _SHAPES)
    right = shape.rlike(f"^({known})") if known else F.lit(False) if main else shape != "VOID"
    detail = none
    if main == ("number",):  # a number that the column cannot hold would load as NULL
        detail = F.when(F.try_variant_get(v, "$", DECIMAL.simpleString()).isNull(), "type")
    if node.enum is not None:
        strs = [e for e in node.enum if isinstance(e, str)]
        others = [json.dumps(e) for e in node.enum if e is not None and not isinstance(e, str)]
        ok = F.lit(False)
        if strs:
            ok = ok | ((shape == "STRING") & F.try_variant_get(v, "$", "string").isin(*strs))
        if others:
            ok = ok | ((shape != "STRING") & F.to_json(v).isin(*others))
        detail = F.coalesce(detail, F.when(strict & ~ok, "enum"))
    if node.fmt in ("date-time", "date"):
        s = F.try_variant_get(v, "$", "string")
        parsed = rfc3339_timestamp(s) if node.fmt == "date-time" else rfc3339_date(s)
        bad = parsed.isNull() if main == ("string",) else (shape == "STRING") & parsed.isNull()
        detail = F.coalesce(detail, F.when(bad, "format"))
    return (F.when(v.isNull(), F.when(strict, "missing") if node.required else none)
             .when(right, detail)
             .when(shape == "VOID", none if node.nullable else F.when(strict, "null"))
             .otherwise("type"))


def faults(node: Node, value: Callable[[tuple[str, ...]], Column], name: str, strict: Column) -> Column:
    """``'path: kind'`` strings (and NULLs) for a value and everything below it, as one array.

    ``value`` gives the VARIANT at a path below the node, SQL NULL when absent. Children are
    checked only when their parent is an object, items only when the value is an array. Where
    ``strict`` is false (records without a schema), absent, null and unlisted values pass.
    """
    v = value(())
    none = F.array().cast("array<string>")
    parts = [F.array(F.concat(F.lit(f"{name}: "), _own_fault(node, v, strict)))]
    if node.props:
        below = [faults(p, lambda path, k=p.name: value((k, *path)), f"{name}.{p.name}", strict) for p in node.props]
        parts.append(F.when(F.schema_of_variant(v).startswith("OBJECT"), F.concat(*below)).otherwise(none))
    if node.items is not None:
        found = F.flatten(F.transform(as_array(v), lambda x: F.array_compact(
            faults(node.items, lambda path: at_path(x, path), f"{name}[]", strict))))
        parts.append(F.when(F.size(found) > 0, _first_of_each_path(found)).otherwise(none))
    return F.concat(*parts)


def _first_of_each_path(found: Column) -> Column:
    def path(fault: Column) -> Column:
        return F.regexp_replace(fault, ": [a-z]+$", "")

    return F.filter(found, lambda fault, i: F.array_position(F.transform(found, path), path(fault)) == i + 1)


def typed(node: Node, value: Callable[[tuple[str, ...]], Column], numbers: str = "decimal") -> Column:
    """The value typed by the node's Spark type (NULL when absent or JSON null); ``value`` as in :func:`faults`."""
    v = value(())
    main = node.main_types
    if len(main) != 1:
        return variant_text(v)
    t = main[0]
    if t == "string" and node.fmt == "date-time":
        return rfc3339_timestamp(F.try_variant_get(v, "$", "string"))
    if t == "string" and node.fmt == "date":
        return rfc3339_date(F.try_variant_get(v, "$", "string"))
    if t == "object" and node.props is not None:
        return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.struct(*[
            typed(p, lambda path, k=p.name: value((k, *path)), numbers).alias(p.name) for p in node.props]))
    if t == "object":
        return F.transform_values(as_object(v), lambda _k, x: variant_text(x))
    if t == "array":
        if node.items is None:
            return F.transform(as_array(v), variant_text)
        return F.transform(as_array(v), lambda x: typed(node.items, lambda path: at_path(x, path), numbers))
    return F.try_variant_get(v, "$", spark_type(node, numbers).simpleString())


def merge_properties(schemas: list[Node]) -> Node:
    """Union of several versions of a stream's schema: columns in order of first declaration."""
    seen: dict[str, Node] = {}
    for s in schemas:
        for p in s.props or ():
            seen.setdefault(p.name, p)
    return Node(None, ("object",), props=tuple(seen.values()))
