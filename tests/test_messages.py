from conftest import feed_frame

from lakeload.sources.messages import scan_messages


def test_envelope_classifies_every_line(spark):
    # Made-up feed lines for the test, covering the odd cases.
    lines = [
        '\ufeff{"type":"SCHEMA","stream":"s","schema":{"type":"object"},"key_properties":[]}',
        '{"type":"RECORD","stream":"s","record":{"a":1}}\r',
        "   ",
        '{"type":"RECORD","stream":"s","record":{"a":1,"a":2}}',
        '{"type":"RECORD","stream":"s","record":{"a":',
        '{"type":"record","stream":"s","record":{}}',
        '{"stream":"s","record":{}}',
        '{"type":5}',
        '[1,2]',
        '{"type":"STATE","value":{"x":1}}',
    ]
    got = [(r.line_no, r.msg_type, r.stream, r.error) for r in scan_messages(feed_frame(spark, lines)).orderBy("line_no").collect()]
    assert got == [
        (1, "SCHEMA", "s", None), (2, "RECORD", "s", None),
        (4, None, None, "malformed"), (5, None, None, "malformed"),
        (6, "record", "s", "unknown_type"), (7, None, "s", "unknown_type"), (8, None, None, "unknown_type"),
        (9, None, None, "malformed"), (10, "STATE", None, None)]
