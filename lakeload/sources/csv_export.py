"""CSV exports, landed as one row per physical line, reassembled into records.

A file is its lines in line order joined by LF. A quoted field may hold commas, doubled
quotes and line breaks, so a record can span lines: a line continues the previous record
when the number of quote characters before it in the file is odd. That count is a prefix
sum over the file's lines, computed in two levels over bins of line numbers, so a large
file never lands in a single task. A CR before a line end belongs to the line end.

Fields are split in the JVM with one regular expression; quoted fields lose their quotes
and doubled quotes become one; an unquoted empty field is NULL. The first record of each
file is its header, whose names are cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.names import clean_name_col
from lakeload.operators.ranges import latest_marker, number_markers, prefix_sum

# One CSV field after a comma: a quoted field or a run of non-commas. Nothing is given back once
# matched, so fields of any length take one pass and no stack.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def records(lines: DataFrame) -> DataFrame:
    """CSV records per file: ``file``, ``record_ord`` (1 = header), ``first_line_no``, ``fields``."""
    q = lines.select("file", "line_no", "text",
                     (F.length("text") - F.length(F.regexp_replace("text", '"', ""))).alias("_q"))
    q = prefix_sum(q, ["file"], "line_no", "_q", "_qbefore")
    starts = q.where(F.pmod(F.col("_qbefore"), 2) == 0).select("file", F.col("line_no"))
    conts = q.where(F.pmod(F.col("_qbefore"), 2) == 1).select("file", "line_no")
    owner = latest_marker(conts, starts, ["file"], "line_no", [], prefix="r").select(
        "file", "line_no", F.col("r_pos").alias("start"))
    numbered = number_markers(starts, ["file"], "line_no", []).select(
        "file", F.col("line_no").alias("start"), F.col("_ord").alias("record_ord"))
    placed = (q.select("file", "line_no", "text")
               .join(owner, ["file", "line_no"], "left")
               .withColumn("start", F.coalesce("start", "line_no")))
    rec = (placed.groupBy("file", "start")
                 .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"))
                 .withColumn("record", F.regexp_replace(F.concat_ws("\n", F.col("_parts.text")), "\r$", ""))
                 .drop("_parts"))
    rec = rec.join(numbered, ["file", "start"]).withColumnRenamed("start", "first_line_no")
    return rec.withColumn("fields", split_fields(F.col("record")))


def split_fields(record):
    """A record's fields as strings: quotes removed, doubled quotes undone, unquoted empty NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)
    return F.transform(raw, lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                                             F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'))
                       .when(f == "", F.lit(None).cast("string"))
                       .otherwise(f))


def with_headers(recs: DataFrame) -> DataFrame:
    """Data records with their file's cleaned header names (``header``) and ``record_no``."""
    headers = recs.where(F.col("record_ord") == 1).select(
        "file", F.transform("fields", lambda h: clean_name_col(F.coalesce(h, F.lit("")))).alias("header"))
    data = recs.where(F.col("record_ord") > 1).withColumn("record_no", (F.col("record_ord") - 1).cast("long"))
    return data.join(headers, "file")
