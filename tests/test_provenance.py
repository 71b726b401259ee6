"""Jobs about where bars come from: lineage, late objects, requested runs, recovery, drift and repair.

They run over a small lake of made-up objects with re-landed copies, ties, nulls, NaN, damaged arrays
and late arrivals, and are compared with brute-force versions of their rules."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake import entrypoints as q
from barlake.functions.dates import validate_run_date
from barlake.plans import lineage
from barlake.schemas import BRONZE_FIELDS
from barlake.sources.recovery import array_objects
from barlake.sources.tables import Tables
from tests import brute

NAN = float("nan")
DAYS = [("2025", "09", "30"), ("2025", "10", "01"), ("2025", "10", "02")]
GOLD_KEY = ["year", "month", "day", "asset"]
MEASURES = {"avg_daily_price": "avg", "max_daily_price": "max", "min_daily_price": "min", "total_daily_volume": "volume", "total_ticks_processed": "ticks"}
SURVIVOR = [7, 5, 2, 3, 4, 6]  # places of the survivor order among the eight fields


def _record(rng: random.Random, day) -> tuple:
    minute = rng.choice([0, 1, 2, 3, 700, 1439])
    time = f"{'-'.join(day)} {minute // 60:02d}:{minute % 60:02d}:00"
    price = [rng.choice([1.0, 2.5, 2.5, None, NAN]) for _ in range(4)]
    return (rng.choice([time] * 9 + ["junk", None]), rng.choice(["AAA", "AAA", "BBB", None]), *price, rng.choice([10.0, 20.25, None]), rng.choice([1, 2, 3, None]))


def _json(record: tuple, rng: random.Random) -> str:
    fields = {k: v for k, v in zip(BRONZE_FIELDS, record) if v is not None or rng.random() < 0.5}
    extra = rng.choice([{}, {"venue": {"a": 1}}, {"price_open": "2.5"}, {"a \"b\": NaN,": [NAN]}, {"asset_ticker": 7}, {"Timestamp": True}])
    text = json.dumps(fields | extra)
    repeated = '"volume_24h": "n/a", "volume_24h": 1.5'
    return f"{text[:-1]}{', ' if len(text) > 2 else ''}{repeated}}}" if rng.random() < 0.1 else text


@pytest.fixture(scope="module", params=[1, 2, 3])
def lake(request, tmp_path_factory) -> str:
    """A folder with made-up input tables."""
    rng = random.Random(request.param)
    folder = str(tmp_path_factory.mktemp("lake"))
    records, files, text = [], [], []
    objects: list[tuple[tuple, list[tuple]]] = []
    for i in range(24):
        day = rng.choice(DAYS)
        if objects and rng.random() < 0.3:
            day, own = rng.choice(objects)  # a copy landed again
        else:
            own = [_record(rng, day) for _ in range(rng.choice([0, 1, 5, 40]))]
        objects.append((day, own))
        layout = rng.choice(["array", "lines", "text", "text"])
        run = dt.datetime(2025, 10, 2, 3) + dt.timedelta(hours=i // 2)
        lag = rng.choice([60.0, 1800.0, 1800.5, 4000.0, 90_000.0, None])
        landed = None if lag is None else run + dt.timedelta(seconds=lag)
        kind = rng.choice(["scheduled", "manual", "backfill", "other"])
        files.append((i, f"bronze/d{i % 3}/same+name%20{i // 3}.json", *day, dt.date(2025, 10, 1), run, landed, kind, layout, 1, len(own)))
        if layout != "text":
            records += [(i, *r) for r in own]
            continue
        items = [_json(r, rng) for r in own]
        form = rng.choice(["lines", "array", "indented", "cut", "wrong"])
        content = "\n".join(items) if form == "lines" else f"[{', '.join(items)}]"
        if form in ("indented", "cut", "wrong") and items:
            content = "\n  [\n" + ",\n".join(x.replace(", ", ",\n   ", 2) for x in items + ["[1]", "null"]) + "\n]\n"
            if form == "cut":
                content = content[: len(content) * 2 // 3]
            if form == "wrong":
                content = content.replace('"BBB"', '"BBB" !', 1)
        text += [(i, n + 1, line) for n, line in enumerate(content.split("\n"))]
    rng.shuffle(text)
    requests = []
    for i in range(60):
        date = "-".join(rng.choice(DAYS)).replace("-0", rng.choice(["-0", "-"]))
        at = dt.datetime(2025, 10, 2) + dt.timedelta(hours=rng.randrange(60))
        requests.append((i, at, rng.choice([date] * 6 + [None, f" {date}", "2025-02-30"]), rng.choice(["silver", "gold", "all", "All"]), "manual"))
    stamp = pa.timestamp("us")
    columns = {
        "bar_records": (records, dict(zip(["snapshot_id", *BRONZE_FIELDS], [pa.int64(), pa.string(), pa.string(), *[pa.float64()] * 5, pa.int64()]))),
        "snapshot_files": (files, {"snapshot_id": pa.int64(), "object_key": pa.string(), "year": pa.string(), "month": pa.string(), "day": pa.string(),
                                   "logical_date": pa.date32(), "run_ts": stamp, "landed_at": stamp, "run_kind": pa.string(), "layout": pa.string(),
                                   "byte_size": pa.int64(), "declared_records": pa.int64()}),
        "snapshot_text": (text, {"snapshot_id": pa.int64(), "line_no": pa.int32(), "line": pa.string()}),
        "run_requests": (requests, {"request_id": pa.int64(), "requested_at": stamp, "run_date_arg": pa.string(), "target": pa.string(), "trigger_kind": pa.string()}),
    }
    for name, (rows, types) in columns.items():
        arrays = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())]
        pq.write_table(pa.table(arrays, names=list(types)), f"{folder}/{name}.parquet")
    return folder


def _plain(values) -> tuple:
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in values)


def _survivors(rows: list[tuple]) -> dict[tuple, tuple]:
    """Surviving eight fields by path day, ticker and timestamp text of (snapshot_id, day, fields) rows."""
    best = {}
    for r in brute.dedup(rows, [1, 2, 3, 4, 5], [4 + i for i in SURVIVOR]):
        best[(*r[1:4], r[5], r[4])] = r[4:]
    return best


def _gold(rows: list[tuple]) -> dict[tuple, dict]:
    groups = collections.defaultdict(list)
    for (*day, asset, _), r in _survivors(rows).items():
        groups[(*day, asset)].append({"timestamp": brute.parse_time(r[0]), "price": r[5], "volume": r[6]})
    return {k: {name: m[short] for name, short in MEASURES.items()} for k, v in groups.items() for m in [brute.measures(v)]}


def test_gold_lineage(spark, lake):
    rows = brute.bronze(lake)
    held = collections.defaultdict(set)
    for r in rows:
        held[(*r[1:4], _plain(r[4:]))].add(r[0])
    want = collections.defaultdict(lambda: {"bars": 0, "sole_bars": 0})
    for (*day, asset, _), r in _survivors(rows).items():
        objects = held[(*day, _plain(r))]
        for i in objects:
            want[(*day, asset, i)]["bars"] += 1
            want[(*day, asset, i)]["sole_bars"] += len(objects) == 1
    brute.assert_same_table(q.gold_lineage(spark, lake).collect(), dict(want), [*GOLD_KEY, "snapshot_id"], ["bars", "sole_bars"])


def test_late_object_alerts(spark, lake):
    rows, want = brute.bronze(lake), {}
    files = {f["snapshot_id"]: f for f in brute.table(lake, "snapshot_files")}
    lag = {i: (f["landed_at"] - f["run_ts"]).total_seconds() for i, f in files.items() if f["landed_at"]}
    late = {i for i, s in lag.items() if s > lineage.LATE_AFTER.get(files[i]["run_kind"], lineage.OTHER_LATE_AFTER)}
    punctual = [r for r in rows if r[0] not in late]
    before = _gold(punctual)
    for i in late:
        day = tuple(files[i][c] for c in ("year", "month", "day"))
        after = _gold([r for r in punctual if r[1:4] == day] + [r for r in rows if r[0] == i])
        changed = sum(k not in before or any(not brute.same(v[m], before[k][m]) for m in MEASURES) for k, v in after.items())
        want[(i,)] = {"lag_seconds": lag[i], "changed_assets": changed, "day": day[2], "run_kind": files[i]["run_kind"]}
    assert want
    brute.assert_same_table(q.late_object_alerts(spark, lake).collect(), want, ["snapshot_id"], ["lag_seconds", "changed_assets", "day", "run_kind"])


def test_requested_runs(spark, lake):
    rows, files = brute.bronze(lake), brute.table(lake, "snapshot_files")
    silver, gold, status = {}, {}, {}
    for r in sorted(brute.table(lake, "run_requests"), key=lambda r: (r["requested_at"], r["request_id"])):
        status[r["request_id"]] = 1
        try:
            day = validate_run_date(r["run_date_arg"])[1:]
        except ValueError:
            continue
        if r["target"] not in ("silver", "gold", "all"):
            continue
        if r["target"] != "gold":
            landed = {f["snapshot_id"] for f in files if (f["year"], f["month"], f["day"]) == day and f["landed_at"] and f["landed_at"] <= r["requested_at"]}
            if not landed:
                continue
            silver[day] = [x for x in rows if x[0] in landed] or silver.get(day, [])
        if r["target"] != "silver":
            if not silver.get(day):
                continue
            gold[day] = (r["request_id"], _gold(silver[day]))
        status[r["request_id"]] = 0
    want = {k: m | {"request_id": i} for i, mart in gold.values() for k, m in mart.items()}
    assert want and 0 < sum(status.values()) < len(status)
    brute.assert_same_table(q.requested_runs(spark, lake).collect(), want, GOLD_KEY, [*MEASURES, "request_id"])
    t = Tables(spark, lake)
    outcomes = q.requests.request_outcomes(t.run_requests, q.bronze_of(t), t.snapshot_files).collect()
    assert {r.request_id: r.exit_status for r in outcomes} == status


def _recoverable(lake: str) -> dict[int, str]:
    """Contents of the text objects that begin as an array and have a line that does not read alone."""
    lines = collections.defaultdict(dict)
    for r in brute.table(lake, "snapshot_text"):
        lines[r["snapshot_id"]][r["line_no"]] = r["line"]
    contents = {i: "\n".join(x[n] for n in sorted(x)) for i, x in lines.items()}
    return {i: c for i, c in contents.items() if c.lstrip()[:1] == "[" and any(brute.parse_line(x) == [brute.NULL_RECORD] for x in c.split("\n"))}


def _elements(content: str) -> list[tuple[int, dict]]:
    """Objects of a JSON array with their positions, up to its end or the first error."""
    found, number, at, before = [], 0, content.index("[") + 1, "["
    while True:
        while content[at : at + 1].isspace():
            at += 1
        if before == "value":
            if content[at : at + 1] != ",":
                return found
            before, at = ",", at + 1
            continue
        try:
            value, at = json.JSONDecoder().raw_decode(content, at)
        except ValueError:
            return found
        number, before = number + 1, "value"
        if isinstance(value, dict):
            found.append((number, value))


def test_damaged_snapshot_recovery(spark, lake):
    day = {f["snapshot_id"]: (f["year"], f["month"], f["day"]) for f in brute.table(lake, "snapshot_files")}
    want = {}
    for i, content in _recoverable(lake).items():
        for n, element in _elements(content):
            want[i, n] = dict(zip(["year", "month", "day", *BRONZE_FIELDS], (*day[i], *brute._record(element))))
    assert want
    brute.assert_same_table(q.damaged_snapshot_recovery(spark, lake).collect(), want, ["snapshot_id", "record_no"], ["year", "month", "day", *BRONZE_FIELDS])


def test_array_reading_stops_at_the_first_error():
    def read(text: str) -> list[int]:
        return [n for n, _ in array_objects(text.split("\n"))]

    assert read('[{"a": 1}, 2, {"b": [NaN, -Infinity]}] {"c": 3}') == [1, 3]
    assert read('[{"a": 1},\n]') == [1] and read("[]") == read("[,{}]") == read("") == read('{"a": 1}') == []
    assert read('[{"a": 1} {"b": 2}]') == [1] and read('[{"a": "x\ny"}]') == [] and read("[{}\n,\n{}\n,{") == [1, 2]
    assert read("[" + "[" * 100_000) == []
    many = [f'{{"n": {i},\n "text": "{"x" * 50}"}}' for i in range(20_000)]
    assert read("[" + ",\n".join(many)) == list(range(1, 20_001))


def test_feed_schema_drift(spark, lake):
    day = {f["snapshot_id"]: (f["year"], f["month"], f["day"]) for f in brute.table(lake, "snapshot_files")}
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}
    want = collections.defaultdict(lambda: {"records": 0, "lost": 0})
    for r in brute.table(lake, "snapshot_text"):
        parsed = brute.parse_line(r["line"])
        if parsed and parsed != [brute.NULL_RECORD] or r["line"].strip() == "{}":
            value = json.loads(r["line"])
            for element, record in zip(value if isinstance(value, list) else [value], parsed):
                kept = {f for f, v in zip(BRONZE_FIELDS, record) if v is not None}
                for field, v in element.items():
                    counts = want[(*day[r["snapshot_id"]], field, names[type(v)])]
                    counts["records"] += 1
                    counts["lost"] += v is not None and field not in kept
    assert any(v["lost"] for v in want.values())
    brute.assert_same_table(q.feed_schema_drift(spark, lake).collect(), dict(want), ["year", "month", "day", "field", "json_type"], ["records", "lost"])


def test_asset_gap_repair(spark, lake):
    rows = brute.bronze(lake)
    runs = {f["snapshot_id"]: (f["run_ts"], f["snapshot_id"]) for f in brute.table(lake, "snapshot_files")}
    minute = lambda t: t.replace(second=0)
    timed = [(r, brute.parse_time(r[4])) for r in rows]
    present = collections.defaultdict(dict)
    for (*day, asset, raw), r in _survivors(rows).items():
        time = brute.parse_time(raw)
        if time and asset is not None and time.strftime("%Y-%m-%d") == "-".join(day):
            present[(*day, asset)][time] = r
    want = {}
    for (*day, asset), bars in present.items():
        start = dt.datetime(*map(int, day))
        whole = [start + dt.timedelta(minutes=m) for m in range(1440)]
        have = {minute(t) for t in bars}
        gap = longest = 0
        for m in whole:
            gap = 0 if m in have else gap + 1
            longest = max(longest, gap)
        if longest < 60:
            continue
        missing = set(whole) - have
        usable = [(r, t) for r, t in timed if t and r[5] == asset and minute(t) in missing]
        if not usable:
            continue
        cover = collections.defaultdict(set)
        for r, t in usable:
            cover[r[0]].add(minute(t))
        best = max(cover, key=lambda i: (len(cover[i]), *runs[i]))
        for t, r in bars.items():
            want[(*day, asset, t)] = {"repaired": False, "source_snapshot_id": None, "price": r[5], "engine_metadata_load_id": r[7]}
        for r in brute.dedup([r for r, _ in usable if r[0] == best], [4], [4 + i for i in SURVIVOR]):
            want[(*day, asset, brute.parse_time(r[4]))] = {"repaired": True, "source_snapshot_id": best, "price": r[9], "engine_metadata_load_id": r[11]}
    got = q.asset_gap_repair(spark, lake).collect()
    brute.assert_same_table(got, want, [*GOLD_KEY, "timestamp"], ["repaired", "source_snapshot_id", "price", "engine_metadata_load_id"])


@pytest.mark.parametrize("job", [q.gold_lineage, q.requested_runs, q.asset_gap_repair, q.feed_schema_drift])
def test_jobs_run_on_odd_tables(spark, odd, job):
    assert job(spark, odd).count() > 0
