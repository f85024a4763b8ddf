"""JSON documents of different shapes. The documents are made up for the tests."""

import json
from chartlens.sources import documents

SHAPES = {
    "deep": {"a": [{"b": [1, 2.5, None]}, {}, []], "é x": {"y": {"z": "text"}}, "t": True, "": "no name"},
    "list": [1, "1", "", [[]], None, 1e300, -7], "number": 5, "null": None, "empty": {}, "text": "a\n\"b\"/c",
}


def plain_values(value, path=()):
    if isinstance(value, (dict, list)) and value:
        for key, child in value.items() if isinstance(value, dict) else enumerate(value):
            yield from plain_values(child, (*path, str(key)))
        return
    kind = ("object" if value == {} and isinstance(value, dict) else "list" if isinstance(value, list) else "null" if value is None
            else "boolean" if isinstance(value, bool) else "text" if isinstance(value, str) else "number")
    yield ("/".join(path), kind, float(value) if kind == "number" else None, value if kind == "text" else str(value).lower() if kind == "boolean" else None)


def test_every_value_of_mixed_documents(spark, tmp_path):
    for name, shape in SHAPES.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(shape, indent=1))
    got = documents.document_values(documents.read_documents(spark, str(tmp_path))).collect()
    want = [(name, *row) for name, shape in SHAPES.items() for row in plain_values(shape)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_nested_values_and_nulls_survive(spark, tmp_path):
    table = spark.sql("select named_struct('a', array(1, null), 'b', cast(null as string), 'd', date'2024-01-02') s, array() e, map('k', 1.5D) m")
    documents.save_documents({"one": documents.as_document(table)}, str(tmp_path))
    text = documents.read_document(spark, str(tmp_path), "one").selectExpr("to_json(value) t").first().t
    assert json.loads(text) == {"s": {"a": [1, None], "b": None, "d": "2024-01-02"}, "e": [], "m": {"k": 1.5}}
