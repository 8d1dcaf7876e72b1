"""Inexact address matching against letter-by-letter comparison of every pair."""

from __future__ import annotations

import random
import re

import pytest

from tests.conftest import tables_dir
from tripscope.operators import address_match
from tripscope.operators import catalogue as cat
from tripscope.plans import venues
from tripscope.sources.tables import GEOCODES, INSPECTIONS, load_table

_ANY = object()  # stands for any text in a pattern
RECORD = ("restaurant_id string, best struct<name: string, street: string, building: string, borough: string, "
          "zipcode: string>")


def _norm(text: str) -> str:
    return re.sub(r"\s+", " ", text.upper()).strip()


def _edits(pattern: list, text: str) -> float:
    """Fewest edits from the pattern to the text; digits can't be edited, and _ANY takes at least one character."""
    row = [0.0] + [float("inf")] * len(text)
    for j, t in enumerate(text):
        row[j + 1] = row[j] + 1 if not t.isdigit() else float("inf")
    for p in pattern:
        new = [float("inf")] * (len(text) + 1)
        if p is _ANY:
            for j in range(1, len(text) + 1):
                new[j] = min(row[j - 1], new[j - 1])
        else:
            for j in range(len(text) + 1):
                costs = [row[j] + 1 if not p.isdigit() else float("inf")]
                if j:
                    t = text[j - 1]
                    costs.append(row[j - 1] if p == t else float("inf") if p.isdigit() or t.isdigit() else row[j - 1] + 1)
                    costs.append(new[j - 1] + 1 if not t.isdigit() else float("inf"))
                new[j] = min(costs)
        row = new
    return row[-1]


def _patterns(building, street, borough, zipcode) -> list[list]:
    """The address as written, and with each blank part filled."""
    parts = [building or "", street or "", borough or "", zipcode or ""]
    found = [list(_norm(" ".join(parts)))]
    for fill in ([2], [3], [2, 3]):
        if all(not parts[i].strip() for i in fill):
            marked = _norm(" ".join("\x01" if i in fill else p for i, p in enumerate(parts)))
            found.append([_ANY if c == "\x01" else c for c in marked])
    return found


def _expected(records, geocodes) -> set:
    known = {}
    for address, lat, lon in geocodes:
        if lat is not None and lon is not None:
            known[_norm(address)] = min(known.get(_norm(address), (lat, lon)), (lat, lon))
    rows = set()
    for i, (_, street, building, borough, zipcode) in records:
        if _norm(" ".join(p or "" for p in (building, street, borough, zipcode))) in known:
            continue
        edits = {k: min(_edits(p, k) for p in _patterns(building, street, borough, zipcode)) for k in known}
        least = min(edits.values(), default=9)
        near = sorted(k for k, n in edits.items() if n == least and n <= 2)
        place = (near[0], *known[near[0]]) if len(near) == 1 else (None, None, None)
        rows.add((i, len(near), int(least) if near else None, *place))
    return rows


def _found(df) -> set:
    return {(r.restaurant_id, r.candidates, r.edits, r.nearest_address, r.lat, r.lon) for r in df.collect()}


def test_made_up_addresses_equal_brute_force(spark):
    rng = random.Random(5)
    streets = ["MAIN ST", "MAIN STREET", "5 AVENUE", "5TH AVENUE", "OAK LN", "OAK LANE", "E 4 ST", "A", "ÉLAN ROAD"]
    boroughs, zips = ["QUEENS", "BRONX", "STATEN ISLAND"], ["10001", "10002", "11201"]
    places = [(str(rng.choice([1, 12, 120, 7])), rng.choice(streets), rng.choice(boroughs), rng.choice(zips)) for _ in range(120)]
    geocodes = [(" ".join(p), 40 + rng.randint(0, 9) / 10, -73 - rng.randint(0, 9) / 10) for p in places]
    geocodes += [("  " + geocodes[0][0].lower(), 39.0, -74.0), ("1 MAIN ST QUEENS 10003", None, -73.0), ("", 1.0, 1.0), ("7 A", 1.0, 2.0)]

    def spoil(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "X", " ", "3"] if rng.random() < 0.9 else ["é"]) + text[at + rng.randint(0, 1):]
        return text

    records = []
    for n, (building, street, borough, zipcode) in enumerate(rng.choices(places, k=170)):
        borough = rng.choice([borough, None, " ", spoil(borough)])
        records.append((str(n), ("n", spoil(street), building, borough, rng.choice([zipcode, zipcode, None, ""]))))
    records += [("blank", ("n", "", "", None, None)), ("odd", ("n", None, "7", "", "10001"))]
    found = address_match.locate_unmatched(
        spark.createDataFrame(records, RECORD), spark.createDataFrame(geocodes, "address string, lat double, lon double"))
    assert _found(found) == _expected(records, geocodes)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_register_addresses_equal_brute_force(spark, scale):
    folder = tables_dir(scale)
    records = cat.current_records(load_table(spark, folder, INSPECTIONS)).selectExpr(
        "restaurant_id", "struct(best.name, best.street, best.building, best.borough, best.zipcode) AS best").collect()
    geocodes = load_table(spark, folder, GEOCODES).select("address", "lat", "lon").collect()
    expected = _expected([(r.restaurant_id, tuple(r.best)) for r in records], [tuple(r) for r in geocodes])
    assert expected and _found(venues.run_locate_unmatched_restaurants(spark, folder)) == expected


def test_the_index_of_known_addresses_is_never_broadcast(spark):
    """It has a row for every piece of every address, which no single process can hold for a whole city."""
    known = spark.createDataFrame([("12 ELM STREET BRONX 10451", 40.8, -73.9)], "address string, lat double, lon double")
    forms = spark.createDataFrame(
        [("12 ELM STRET BRONX 10451", "12 ELM STRET BRONX 10451", "", False), ("1 ELM STRET BRONX", "1 ELM STRET BRONX", "", True)],
        "written string, front string, back string, open boolean")
    nearest = address_match.nearest_addresses(forms, known)
    plan = nearest._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "place#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert [(r["written"], r["edits"], r["candidates"]) for r in nearest.collect()] == [("12 ELM STRET BRONX 10451", 1, 1)]
