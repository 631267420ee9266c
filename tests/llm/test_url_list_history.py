"""Block lists by date against a replay of their entries. Hosts, lists and captures are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from cohortml.llm.url_list_history import filter_captures

ENTRIES = "rule string, category string, listed boolean, changed_at timestamp"
CAPTURES = "page_id long, url string, fetched_at timestamp"


def _day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def _keys(host: str, path: list[str]) -> set[str]:
    labels = host.split(".")
    return {".".join(labels[i:]) for i in range(len(labels))} | {"/".join([host, *path[:i]]) for i in range(1, len(path) + 1)}


def _verdict(entries, host, path, at):
    """Replay every rule's entries up to the fetch; the longest rule listed then decides."""
    active = []
    for rule, category in {(e[0], e[1]) for e in entries if e[0] in _keys(host, path)}:
        since = None
        times = sorted({e[3] for e in entries if e[:2] == (rule, category) and e[3] <= at})
        for time in times:
            listed = all(e[2] for e in entries if e[:2] == (rule, category) and e[3] == time)
            since = (since or time) if listed else None
        if since:
            active.append((-len(rule), category, rule, since))
    if not active:
        return (False, None, None, None)
    _, category, rule, since = min(active)
    return (True, rule, category, since)


def test_verdicts_equal_a_replay(spark):
    draw = random.Random(8)
    hosts = [f"{a}{b}.{c}" for a in ("", "www.", "m.www.") for b in ("alpha", "beta") for c in ("org", "net")]
    paths = [[], ["forum"], ["forum", "old"], ["shop"]]
    rules = ["/".join([h, *p]) for h in [*hosts, "org"] for p in paths[: 1 if h == "org" else 4]]
    entries = [(draw.choice(rules), draw.choice("abc"), draw.random() < 0.6, _day(draw.randrange(30))) for _ in range(400)]
    asked = [(i, draw.choice(hosts), draw.choice(paths), _day(draw.randrange(-1, 32))) for i in range(500)]
    captures = [(i, f"https://{host}/{'/'.join(path)}?q=1", at) for i, host, path, at in asked]
    found = filter_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    got = {r.page_id: (r.blocked, r.rule, r.category, r.listed_from) for r in found}
    assert len(found) == len(asked)
    assert got == {i: _verdict(entries, host, path, at) for i, host, path, at in asked}
    assert 0 < sum(v[0] for v in got.values()) < len(got)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], CAPTURES), spark.createDataFrame([(1, "http://alpha.org", _day(0))], CAPTURES)
    entries = spark.createDataFrame([], ENTRIES)
    assert filter_captures(none, entries).collect() == []
    assert [r.blocked for r in filter_captures(some, entries).collect()] == [False]
