"""Header parsing and line decoding on a small header covering every attribute type."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skewlearn.sources import decode, headers, tables

TOY = """@relation toy
@attribute length real [0.0, 10.0]
@attribute offset integer [-4, 4]
@attribute shape {H, E, C}
@attribute flag {only}
@attribute score real
@attribute class {negative, positive}
@inputs length, offset, shape, flag, score
@outputs class
"""

# Keywords in mixed case, CRLF line ends, class declared first with no @inputs/@outputs,
# an integer without range, a {min, max} domain, a one-point range and an input named classroom.
ODD = (
    "@relation cereal\r\n@ATTRIBUTE class {no, yes}\r\n@attribute classroom {a, b}\r\n"
    "@attribute weight integer\r\n@attribute mode {min, max}\r\n@attribute k REAL [3, 3]\r\n@data\r\n"
)

T0 = dt.datetime(2026, 1, 12)


def header_frame(spark, rows):
    return spark.createDataFrame(
        [(hid, ds, f"{ds}/{hid}.header", T0 + dt.timedelta(days=hid), text) for hid, ds, text in rows],
        tables.HEADER_FILES,
    )


def lines_frame(spark, dataset, lines):
    return spark.createDataFrame(
        [(i + 1, dataset, "tra", f"{dataset}/f.dat", i + 1, T0, T0, line) for i, line in enumerate(lines)],
        tables.DATA_LINES,
    )


def test_catalog_every_type(spark):
    hf = header_frame(spark, [(1, "toy", TOY), (2, "cereal", ODD)])
    rows = {(r.dataset, r.position): r for r in headers.attribute_catalog(hf).collect()}
    assert rows[("toy", 0)].kind == "bounded" and rows[("toy", 0)].lo == 0.0 and rows[("toy", 0)].hi == 10.0
    assert rows[("toy", 2)].domain == ["H", "E", "C"]
    assert rows[("toy", 4)].kind == "unbounded"
    assert rows[("toy", 5)].role == "output"
    assert [rows[("toy", i)].role for i in range(5)] == ["input"] * 5
    assert rows[("cereal", 0)].role == "output" and rows[("cereal", 0)].name == "class"
    assert rows[("cereal", 1)].role == "input" and rows[("cereal", 1)].kind == "nominal"
    assert rows[("cereal", 2)].kind == "unbounded"
    assert rows[("cereal", 3)].domain == ["min", "max"]
    assert rows[("cereal", 4)].lo == 3.0 and rows[("cereal", 4)].hi == 3.0
    assert len([k for k in rows if k[0] == "cereal"]) == 5


def test_current_header_and_shape(spark):
    newer = TOY.replace("[0.0, 10.0]", "[0.0, 20.0]")
    hf = header_frame(spark, [(1, "toy", TOY), (5, "toy", newer)])
    cur = headers.current_catalog(hf)
    assert {r.header_id for r in cur.collect()} == {5}
    shape = headers.dataset_shape(cur).collect()[0]
    assert (shape.n_features, shape.n_classes) == (5, 2)
    codes = {(r.position, r.value): r.code for r in headers.encoding_table(cur).collect()}
    assert codes[(2, "E")] == 1 * (1 / 2) and codes[(3, "only")] == 0.0 and codes[(5, "positive")] == 1.0


def decode_toy(spark, lines, text=TOY, dataset="toy"):
    hf = header_frame(spark, [(1, dataset, text)])
    cat = headers.current_catalog(hf)
    return {r.line_id: r for r in decode.decode_lines(lines_frame(spark, dataset, lines), cat).collect()}


def test_decode_examples_and_edge_cases(spark):
    lines = [
        "2.5,0,H,only,7.25,negative",
        "10.0,-4,C,only,-3,positive",
        "?,4,?,only,?,negative",
        "12.5,2,E,only,0,negative",
        " 2.5, 0, H, only, 7.25, negative\r",
        "2.5,0,H,only,7.25,negative,extra",
        "1,0,H,only,0,?",
        "",
        "@data",
    ]
    out = decode_toy(spark, lines)
    assert out[1].features == [0.25, 0.5, 0.0, 0.0, 7.25] and out[1].label == 0.0
    assert out[2].features == [1.0, 0.0, 1.0, 0.0, -3.0] and out[2].label == 1.0
    assert out[3].features == [-1.0, 1.0, -1.0, 0.0, -1.0]
    assert out[4].features == [1.25, 0.75, 0.5, 0.0, 0.0]
    assert out[5].features == out[1].features and out[6].features == out[1].features
    assert out[7].label == -1.0 and out[7].reason is None
    assert 8 not in out and 9 not in out
    assert all(r.reason is None for r in out.values())


def test_decode_failures_report_first_reason(spark):
    lines = ["1,0,Z,only,0,negative", "x,0,H,only,0,negative", "1,0,H", "1..2,0,Q,only,0,negative", "NaN,0,H,only,0,negative", "0x1F,0,H,only,0,negative", ",0,H,only,0,negative", "1,0,h,only,0,negative"]
    out = decode_toy(spark, lines)
    assert (out[1].reason, out[1].position) == ("unknown_value", 2)
    assert (out[2].reason, out[2].position) == ("bad_number", 0)
    assert (out[3].reason, out[3].position) == ("too_few_fields", None)
    assert (out[4].reason, out[4].position) == ("bad_number", 0)
    assert all(out[i].reason == "bad_number" for i in (5, 6, 7))
    assert (out[8].reason, out[8].position) == ("unknown_value", 2)


def test_decode_class_first_and_point_range(spark):
    out = decode_toy(spark, ["yes,b,12,max,3", "no,a,?,min,7"], text=ODD, dataset="cereal")
    assert out[1].label == 1.0 and out[1].features == [1.0, 12.0, 1.0, 0.0]
    assert out[2].label == 0.0 and out[2].features == [0.0, -1.0, 0.0, 0.0]


def test_no_header_lines_fail(spark):
    hf = header_frame(spark, [(1, "toy", TOY)])
    lines = lines_frame(spark, "other", ["1,2,3"])
    row = decode.decode_lines(lines, headers.current_catalog(hf)).collect()[0]
    assert row.reason == "no_header"


def test_long_form_decode_matches_broadcast(spark):
    lines = ["2.5,0,H,only,7.25,negative", "1,0,Z,only,0,negative", "1,0,H", "?,4,?,only,?,negative", "x,0,H,only,0,negative"]
    hf = header_frame(spark, [(1, "toy", TOY)])
    cat = headers.current_catalog(hf)
    lf = lines_frame(spark, "toy", lines)
    a = decode.decode_lines(lf, cat).select("line_id", "reason", "position", "label", "features")
    b = decode.decode_lines(lf, cat, broadcast_limit=0).select("line_id", "reason", "position", "label", "features")
    assert sorted(a.collect()) == sorted(b.collect())


def test_decode_plan_has_no_python_and_one_shuffle(spark):
    hf = header_frame(spark, [(1, "toy", TOY)])
    dec = decode.decode_lines(lines_frame(spark, "toy", ["2.5,0,H,only,7.25,negative"]), headers.current_catalog(hf))
    plan = dec._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_examples_compute_values_once_a_line(spark):
    cat = headers.current_catalog(header_frame(spark, [(1, "toy", TOY)]))
    found = decode.examples(decode.decode_lines(lines_frame(spark, "toy", ["2.5,0,H,only,7.25,negative"]), cat))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("zip_with(") == 1


def test_attribute_scales_are_computed_once_a_dataset(spark):
    cat = headers.current_catalog(header_frame(spark, [(1, "toy", TOY)]))
    found = decode.examples(decode.decode_lines(lines_frame(spark, "toy", ["2.5,0,H,only,7.25,negative"]), cat))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    per_line = next(line for line in plan.splitlines() if "zip_with(" in line)
    assert ".hi" not in per_line and ".lo" not in per_line


def test_numbers_without_a_range_to_scale_by(spark):
    out = decode_toy(spark, ["no,a,+.5e1,min,?", "no,a,1,min,x", "no,a,1d,min,3", "no,a,1,min,-9"], text=ODD, dataset="cereal")
    assert out[1].features == [0.0, 5.0, 0.0, -1.0]
    assert (out[2].reason, out[2].position) == ("bad_number", 4)
    assert (out[3].reason, out[3].position) == ("bad_number", 2)
    assert out[4].features == [0.0, 1.0, 0.0, 0.0]


def test_column_encoders_match_decoder(spark):
    from skewlearn.operators import encoding

    hf = header_frame(spark, [(1, "toy", TOY)])
    cat = headers.current_catalog(hf).collect()
    rows = [("2.5", "0", "H", "only", "7.25", "negative"), ("?", "4", "?", "only", "?", "negative"),
            ("12.5", "2", "E", "only", "0", "positive")]
    df = spark.createDataFrame(rows, "length string, offset string, shape string, flag string, score string, class string")
    got = [(r.label, r.features) for r in encoding.encode_with_catalog(df, cat).collect()]
    assert got == [(0.0, [0.25, 0.5, 0.0, 0.0, 7.25]), (0.0, [-1.0, 1.0, -1.0, 0.0, -1.0]), (1.0, [1.25, 0.75, 0.5, 0.0, 0.0])]


def test_current_catalog_merge_replaces_changed_dataset_only(spark, tmp_path):
    from skewlearn.plans import catalog_table

    root = str(tmp_path / "catalog")
    first = header_frame(spark, [(1, "toy", TOY), (2, "cereal", ODD)])
    a = catalog_table.merge_current_catalog(headers.current_catalog(first), root)
    assert {(r.dataset, r.header_id) for r in a.collect()} == {("toy", 1), ("cereal", 2)}
    version, _ = catalog_table.latest_snapshot(spark, root)
    same = catalog_table.merge_current_catalog(headers.current_catalog(first), root)
    assert catalog_table.latest_snapshot(spark, root)[0] == version
    assert sorted(same.collect()) == sorted(a.collect())
    newer = TOY.replace("[0.0, 10.0]", "[0.0, 20.0]")
    second = header_frame(spark, [(1, "toy", TOY), (2, "cereal", ODD), (9, "toy", newer)])
    b = catalog_table.merge_current_catalog(headers.current_catalog(second), root)
    rows = {(r.dataset, r.position): r for r in b.collect()}
    assert rows[("toy", 0)].header_id == 9 and rows[("toy", 0)].hi == 20.0
    assert {r.header_id for r in b.collect() if r.dataset == "cereal"} == {2}
    assert catalog_table.latest_snapshot(spark, root)[0] == version + 1
