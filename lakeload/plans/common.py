"""Shared building blocks for the jobs: the parsed feed, its schemas, typed streams."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.jsonvalues import as_object, member
from lakeload.operators.typing import SchemaCatalog, collect_schemas, stream_records, with_schema
from lakeload.sinks.tables import ensure_checkpoint_dir
from lakeload.sources.messages import ORDER, envelope, read_table


@dataclass
class Feed:
    """The landed feed of one folder, or the given ``landed`` lines, parsed lazily and shared by a job's steps."""

    spark: SparkSession
    folder: str
    landed: DataFrame | None = None
    _typed: dict = field(default_factory=dict)

    @cached_property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "feed_lines") if self.landed is None else self.landed

    @cached_property
    def env(self) -> DataFrame:
        """Every line with its classification (blank lines included)."""
        return envelope(self.lines)

    @cached_property
    def messages(self) -> DataFrame:
        """Non-blank lines (malformed and unknown ones included)."""
        return self.env.where(~F.col("blank"))

    @cached_property
    def good(self) -> DataFrame:
        """Well-formed messages of the three known types."""
        return self.messages.where(F.col("error").isNull())

    @cached_property
    def catalog(self) -> SchemaCatalog:
        return collect_schemas(self.good)

    @cached_property
    def records(self) -> DataFrame:
        """RECORD messages with the governing schema (``schema_id``, ``schema_keys``)."""
        return with_schema(self.good, self.lines)

    @cached_property
    def saved_records(self) -> DataFrame:
        """The same records stored in the shared checkpoint folder, for jobs that pass over them more than once."""
        ensure_checkpoint_dir(self.spark)
        return self.records.select(*ORDER, "stream", "text", "rec", "schema_id").checkpoint(eager=True)

    def stream(self, name: str, numbers: str = "decimal") -> DataFrame:
        """One stream's records typed to its declared columns, with ``reasons``/``valid``."""
        key = (name, numbers)
        if key not in self._typed:
            self._typed[key] = stream_records(self.__dict__.get("saved_records", self.records), self.catalog, name, numbers)
        return self._typed[key]

    def valid(self, name: str, numbers: str = "decimal") -> DataFrame:
        """Valid typed records of a stream, materialised once in the shared checkpoint folder.

        Typing compiles the stream's schemas into large projections; a reliable checkpoint
        evaluates them once and gives every downstream map, flatten and write a short plan.
        """
        key = ("valid", name, numbers)
        if key not in self._typed:
            ensure_checkpoint_dir(self.spark)
            self._typed[key] = self.stream(name, numbers).where(F.col("valid")).drop(
                "line", "blank", "error", "msg_type", "schema_keys", "reasons").checkpoint(eager=True)
        return self._typed[key]

    def columns(self, name: str) -> list[str]:
        return [c for c, _ in self.catalog.columns(name)]

    def key_properties(self, name: str) -> tuple[str, ...]:
        versions = self.catalog.versions.get(name, ())
        return versions[-1].key_properties if versions else ()

    def keyed_streams(self) -> list[str]:
        return [s for s in sorted(self.catalog.versions) if self.key_properties(s)]


def key_json(rec: Column, keys: tuple[str, ...]) -> Column:
    """Compact JSON array of a record's key values, in key-property order."""
    obj = as_object(rec)
    parts = [F.to_json(member(obj, k)) for k in keys]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def keys_present(rec: Column, keys: tuple[str, ...]) -> Column:
    obj = as_object(rec)
    cond = F.lit(True)
    for k in keys:
        v = member(obj, k)
        cond = cond & v.isNotNull() & ~F.is_variant_null(v)
    return cond
