"""Similar names against a comparison of all pairs. All names are made up for the tests."""

from __future__ import annotations

import random

from pagelake.operators.similar import similar_listings
from pagelake.spec import RECORD_SCHEMA


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, name: str) -> str:
    letters = list(name)
    for _ in range(rng.randrange(len(name) // 4 + 2)):
        at = rng.randrange(len(letters) + 1)
        letters[at : at + rng.randrange(2)] = rng.choice(("", "x", "é", "q"))
    return "".join(letters)


def test_pairs_match_a_comparison_of_all_names(spark):
    rng = random.Random(9)
    names = ["", " ", "a", "Ab", "abcd", "abcde", "Old Harbor Brewing", "Große Brauerei am See", "x" * 60 + "yz" * 40]
    names += [edited(rng, rng.choice(names)) for _ in range(150)]
    rows = []
    for i, name in enumerate(names):
        row = dict.fromkeys(RECORD_SCHEMA.names) | {"id": f"{i * 37 % 1000:04}", "name": name.upper() if i % 7 == 0 else name}
        rows.append(row | {"city": rng.choice(("Lima", " lima\t", "Quito")), "country": "Peru", "brewery_type": "micro"})
    rows += [dict(rows[20], id="n1", name=None), dict(rows[20], id="n2", city=None), dict(rows[20], id=None)]
    silver = spark.createDataFrame([tuple(r[c] for c in RECORD_SCHEMA.names) for r in rows], RECORD_SCHEMA)

    want = {}
    whole = [(r["id"], r["name"].strip().lower(), r["city"].strip().lower(), r["name"]) for r in rows if r["id"] and r["name"] is not None and r["city"]]
    for a, name_a, city_a, raw_a in whole:
        for b, name_b, city_b, raw_b in whole:
            if a < b and city_a == city_b and 5 * (d := distance(name_a, name_b)) <= max(len(name_a), len(name_b)):
                want[a, b] = (raw_a, raw_b, d)
    got = {(r.id_a, r.id_b): (r.name_a, r.name_b, r.distance) for r in similar_listings(silver).collect()}
    assert len(want) > 100 and got == want
