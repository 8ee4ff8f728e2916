"""Audit field diffs against a plain JSON model, and strict JSON classification."""

import json

import pytest

from compare import data_dir, duck
from stockflow.functions.json_text import _kind
from stockflow.plans import audit


def _value(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def model_field_diffs(rows):
    out = set()
    for audit_id, old, new in set(rows):
        images = []
        for text in (old, new):
            if text is None:
                images.append({})
                continue
            try:
                parsed = json.loads(text)
            except ValueError:
                parsed = None
            images.append(parsed if isinstance(parsed, dict) else None)
        if images[0] is None or images[1] is None:
            continue
        for field in set(images[0]) | set(images[1]):
            a, b = _value(images[0].get(field)), _value(images[1].get(field))
            if a != b:
                out.add((audit_id, field, a, b))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_field_diffs_match_model(spark, folder):
    source = data_dir(folder)
    rows = duck(source).sql("SELECT audit_id, old_values, new_values FROM audit_log").fetchall()
    got = {(r.audit_id, r.field, r.old_value, r.new_value)
           for r in audit.audit_field_diffs(spark, source).collect()}
    assert got == model_field_diffs(rows)


@pytest.mark.parametrize("text,kind", [
    ('{"a": 1}', 1), (' {"a": 1} ', 1), ('{"a":1,"a":2}', 1), ("[1, 2]", 2), ("null", 2),
    ('"s"', 2), ('{"a": 1', 0), ('{"a": 1}x', 0), ("", 0), ("NaN", 0), (None, None),
])
def test_json_kind(text, kind):
    assert _kind(text) == kind
