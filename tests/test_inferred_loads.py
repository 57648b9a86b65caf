"""Streams loaded with inferred columns, against expected rows written by hand and types merged in plain Python."""

import itertools
import json
import random
from pyspark.sql import types as T
from lakeload.sinks.tables import Destination


def raw(stream, record):
    """A made-up RECORD message around a record's text."""
    return f'{{"type": "RECORD", "stream": {json.dumps(stream)}, "record": {record}}}'


LINES = [
    raw("a", '{"id": 1, "full name": "x", "n": 1, "z": 0.5, "mixed": "5", "o": {"k, l": 1, "m": []}, "e": {}}'),
    raw("a", '{"id": 2, "full.name": "y", "n": 12.00, "z": 1e2, "mixed": 5.10, "o": {"k, l": 2.5, "m": [null, {"q": true}]}}'),
    raw("a", '{"id": 2, "full.name": "y", "full name": "z"}'),                      # two values for one column
    raw("a", '{"id": 12345678901234567890, "full name": null}'),                   # beyond bigint
    raw("a", '{"id": 3, "n": 0.12345678901234567890123456}'),                      # more places than the column has
    raw("a", '{"id": 4, "mixed": {"b": 1.0,  "a": [1 ]}, "full name": null, "full.name": "w", "o": null, "n": 7}'),
    raw("b/c", '{"only": null}'), raw("B c", '{"v": "1"}'), raw("b/c", "{}"), raw("a", "[1]"), '{"type": "RECORD", "record": {"x": 1}}', "no message"]


def test_table_names_never_clash():
    names = Destination("d", names={"x": "y"}).tables(["x", "A", "a", "quarantine", "é", "ok"], ("quarantine",))
    assert names["x"] == "y" and names["ok"] == "ok" and names["quarantine"] != "quarantine"
    assert len({n.lower() for n in names.values()}) == 6 and all(n.replace("_", "a").isalnum() and n.isascii() for n in names.values())
    assert Destination("d", catalog="c").full_name("t`") == "`c`.`d`.`t```"


def made_up_values(r, depth=0):
    kinds = [None, True, 1, 2.5, "s", 1e30]
    if depth < 2:
        kinds += [[made_up_values(r, depth + 1) for _ in range(r.randrange(3))], {k: made_up_values(r, depth + 1) for k in r.sample(["a b", "1c", "`", ""], r.randrange(3))}] * 2
    return r.choice(kinds)


def expected(values):
    """The type of JSON values as a simple string, by the rules in plain Python."""
    values = [v for v in values if v is not None]
    kinds = {type(v) for v in values}
    if kinds == {bool}:
        return "boolean"
    if kinds and kinds <= {int, float}:
        return "double" if 1e30 in values else "decimal(38,18)" if float in kinds else "bigint"
    if kinds == {list}:
        return f"array<{expected(list(itertools.chain(*values)))}>"
    if kinds == {dict}:
        return "struct<" + ",".join(f"{k}:{expected([v.get(k) for v in values])}" for k in sorted(set().union(*values))) + ">"
    return "string"
