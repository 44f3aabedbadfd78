"""Jobs over the sf0.001 tables compared with plain-Python versions written from the rules."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from skewlearn.plans import catalog_table, profile, scan, submissions, workflows

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_header(text):
    lines = [l.strip() for l in text.split("\n")]
    lines = [l for l in lines if l]
    attrs, out_name = [], None
    for l in lines:
        kw = l.split()[0].lower()
        if kw == "@outputs":
            out_name = re.split(r"[\s,]+", l.split(None, 1)[1].strip())[0].lower()
    for l in lines:
        if l.split()[0].lower() != "@attribute":
            continue
        name = re.match(r"^\S+\s+([^\s{\[]+)", l).group(1)
        body = l[re.match(r"^\S+\s+[^\s{\[]+", l).end():]
        nom = re.search(r"\{(.*)\}", body)
        rng = re.search(r"\[\s*([^,\]]*?)\s*,\s*([^\]]*?)\s*\]", body)
        if nom:
            attrs.append({"name": name, "kind": "nominal", "domain": re.sub(r"\s", "", nom.group(1)).split(",")})
        elif rng:
            attrs.append({"name": name, "kind": "bounded", "lo": float(rng.group(1)), "hi": float(rng.group(2))})
        else:
            attrs.append({"name": name, "kind": "unbounded"})
    target = out_name or "class"
    for a in attrs:
        a["role"] = "output" if a["name"].lower() == target else "input"
    return attrs


def current_headers(hf):
    cur = {}
    for r in hf.itertuples():
        key = (r.modified_at, r.header_id)
        if r.dataset not in cur or key > cur[r.dataset][0]:
            cur[r.dataset] = (key, parse_header(r.text))
    return {d: v[1] for d, v in cur.items()}


def decode_line(line, attrs):
    """(label, features, reason, position) or None for a skipped line."""
    t = line.strip()
    if t == "" or t.startswith("@"):
        return None
    toks = [x.strip() for x in t.split(",")]
    if len(toks) < len(attrs):
        return (None, None, "too_few_fields", None)
    vals, label = [], None
    for i, (tok, a) in enumerate(zip(toks, attrs)):
        if tok == "?":
            v = -1.0
        elif a["kind"] == "nominal":
            if tok not in a["domain"]:
                return (None, None, "unknown_value", i)
            idx, k = a["domain"].index(tok), len(a["domain"])
            v = float(idx) if a["role"] == "output" else (0.0 if k == 1 else idx * (1 / (k - 1)))
        else:
            if not NUM.match(tok):
                return (None, None, "bad_number", i)
            x = float(tok)
            if a["kind"] == "bounded":
                v = 0.0 if a["hi"] == a["lo"] else (x - a["lo"]) / (a["hi"] - a["lo"])
            else:
                v = x
        if a["role"] == "output":
            label = v
        else:
            vals.append(v)
    return (label, vals, None, None)


@pytest.fixture(scope="module")
def plain(sf001):
    hf = pd.read_parquet(f"{sf001}/header_files.parquet")
    dl = pd.read_parquet(f"{sf001}/data_lines.parquet").drop_duplicates("line_id")
    heads = current_headers(hf)
    ok, bad = {}, {}
    for r in dl.itertuples():
        attrs = heads.get(r.dataset)
        if attrs is None:
            if r.line.strip() and not r.line.strip().startswith("@"):
                bad[r.line_id] = ("no_header", None)
            continue
        res = decode_line(r.line, attrs)
        if res is None:
            continue
        label, feats, reason, pos = res
        if reason:
            bad[r.line_id] = (reason, pos)
        else:
            ok[r.line_id] = (r.dataset, r.split, label, feats)
    return {"ok": ok, "bad": bad, "lines": dl}


def test_keel_scan_matches_plain_decoder(spark, sf001, plain):
    got = {r.line_id: r for r in scan.keel_scan(spark, sf001).collect()}
    assert set(got) == set(plain["ok"])
    for lid, (ds, split, label, feats) in plain["ok"].items():
        r = got[lid]
        assert (r.dataset, r.split, r.label) == (ds, split, label)
        assert r.features == pytest.approx(feats, rel=1e-12, abs=1e-12)


def test_quarantine_matches_plain_decoder(spark, sf001, plain):
    got = {r.line_id: (r.reason, r.position) for r in scan.quarantine_lines(spark, sf001).collect()}
    assert got == plain["bad"]


def test_column_stats_match_pandas(spark, sf001, plain):
    rows = [(ds, split, i, v) for ds, split, _, feats in plain["ok"].values() for i, v in enumerate(feats)]
    pdf = pd.DataFrame(rows, columns=["dataset", "split", "feature", "v"])
    want = pdf.groupby(["dataset", "split", "feature"])["v"].agg(["count", "mean", "var", "min", "max"])
    got = {(r.dataset, r.split, r.feature): r for r in profile.column_stats(spark, sf001).collect()}
    assert len(got) == len(want)
    for key, w in want.iterrows():
        g = got[key]
        var = 0.0 if w["count"] == 1 else w["var"]
        assert g.n == w["count"] and g.mean == pytest.approx(w["mean"]) and g.variance == pytest.approx(var, rel=1e-9, abs=1e-12)
        assert (g.min, g.max) == (w["min"], w["max"])


def test_submission_metrics_match_plain_scoring(spark, sf001, plain):
    subs = pd.read_parquet(f"{sf001}/submissions.parquet")
    preds = pd.read_parquet(f"{sf001}/submitted_preds.parquet").drop_duplicates()
    hf = pd.read_parquet(f"{sf001}/header_files.parquet")
    heads = current_headers(hf)
    classes = {d: next(a["domain"] for a in attrs if a["role"] == "output") for d, attrs in heads.items()}
    n_rows = preds.groupby(["submission_id", "line_id"]).size()
    single = preds.set_index(["submission_id", "line_id"]).loc[n_rows[n_rows == 1].index].reset_index()
    ds_of = dict(zip(subs.submission_id, subs.dataset))
    cells = {}
    for r in single.itertuples():
        ds = ds_of[r.submission_id]
        ex = plain["ok"].get(r.line_id)
        if ex is None or ex[0] != ds or ex[1] != "tst" or ex[2] < 0 or r.predicted is None:
            continue
        tok = r.predicted.strip()
        if tok not in classes[ds]:
            continue
        key = (r.submission_id, ex[2], float(classes[ds].index(tok)))
        cells[key] = cells.get(key, 0) + 1
    got = {(r.submission_id, r.label, r.prediction): r.n for r in submissions.confusion_matrix(spark, sf001).collect()}
    assert {k: v for k, v in got.items() if v} == cells
    for sid, ds in ds_of.items():
        k = len(classes[ds])
        assert sum(1 for key in got if key[0] == sid) == k * k
    acc = {r.submission_id: r.accuracy for r in submissions.accuracy(spark, sf001).collect()}
    for sid in ds_of:
        tot = sum(v for (s, _, _), v in cells.items() if s == sid)
        hit = sum(v for (s, a, b), v in cells.items() if s == sid and a == b)
        assert acc[sid] == (pytest.approx(hit / tot) if tot else None)


def test_current_headers_merge_is_stable(spark, sf001):
    a = catalog_table.current_headers(spark, sf001).collect()
    b = catalog_table.current_headers(spark, sf001).collect()
    assert sorted(a) == sorted(b)
    assert {r.dataset for r in a} == {"contact", "ss3", "cereal"}


def test_undersample_job_is_subset(spark, sf001, plain):
    got = workflows.undersample(spark, sf001).collect()
    for r in got:
        ds, split, label, _ = plain["ok"][r.line_id]
        assert (ds, split, label) == (r.dataset, "tra", r.label)
    assert {r.line_id for r in got if r.label == 1.0} == {
        lid for lid, (ds, split, label, _) in plain["ok"].items()
        if split == "tra" and label == 1.0 and ds in ("contact", "cereal")
    }
