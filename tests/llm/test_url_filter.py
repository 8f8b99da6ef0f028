"""Tests for the URL rule as-of join against a per-capture rule replay. All sites are fictitious."""

import random
import re
from datetime import datetime, timedelta

import pytest

from coverbook.llm.url_filter import ACTIONS, apply_url_rules
from coverbook.operators import joins
from tests.support import assert_rows, get_query_plan, rows

START = datetime(2025, 1, 1)


def run_url_filter(spark, captures, rules):
    captures = spark.createDataFrame(captures, "url string, fetched_at timestamp_ntz")
    return apply_url_rules(
        captures.selectExpr(
            "*", "'mine' AS blocked", "'mine' AS pattern", "'mine' AS fetch"
        ),
        spark.createDataFrame(
            rules, "pattern string, action string, effective_at timestamp_ntz"
        ),
    )


def replay_filter_rules(rules, host, path, fetched_at):
    latest_rules = {}
    for pattern, action, effective_at in sorted(
        rules, key=lambda rule: (rule[2], -ACTIONS.index(rule[1]))
    ):
        domain = pattern.partition("/")[0]
        is_match = f".{host}".endswith(f".{domain}") and f"{domain}{path}/".startswith(
            f"{pattern}/"
        )
        if is_match and effective_at <= fetched_at:
            latest_rules[len(domain), len(pattern)] = (
                action == "block",
                pattern,
                action,
                effective_at,
            )
    active_rules = [
        latest_rules[key]
        for key in sorted(latest_rules)
        if latest_rules[key][2] != "remove"
    ]
    return active_rules[-1] if active_rules else (False, None, None, None)


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_applies_rules_as_of_fetch_time(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(0)
    hosts = ["test", "a.test", "b.a.test", "c.b.a.test", "ba.test", "other.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    timestamps = [START + timedelta(hours=8 * step) for step in range(30)]
    rules = [
        (
            rng.choice(hosts[:-1]) + rng.choice(paths),
            rng.choice(ACTIONS),
            rng.choice(timestamps),
        )
        for _ in range(150)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(timestamps))
        for _ in range(900)
    ]
    result = run_url_filter(
        spark, [(f"https://{h}{p}", ts) for h, p, ts in captures], rules
    )
    expected = [
        (f"https://{h}{p}", ts, *replay_filter_rules(rules, h, p, ts))
        for h, p, ts in captures
    ]
    assert_rows(result.drop("pattern", "fetch"), expected)
    assert not re.search(
        "EvalPython|InArrow|InPandas|NestedLoop|Cartesian", get_query_plan(result)
    )


def test_edge_case_urls_and_rules(spark):
    blocked_by_url = {
        "HTTP://user:pw@WWW.Bad.Test.:8080//a?x=/ok#/ok": True,
        "bad.test": True,
        "//bad.test?good.test": True,
        "https://bad.test/ok/page": False,
        "https://bad.test/OK": True,
        "https://bad.test@good.test/": False,
        "https://good.test/@bad.test": False,
        "http://[::1]:80/": True,
        "https://" + "a." * 20_000 + "bad.test" + "/b" * 20_000: True,
        "": False,
        "https:///": False,
        None: False,
    }
    rules = [
        ("Bad.test/", " BLOCK", START),
        ("https://bad.test/ok", "allow", START),
    ] * 2
    rules += [("[::1]", "block", START), (None, "block", START), ("", "block", START)]
    rules += [("good.test", None, START), ("good.test", "ban", START)]
    rules += [("good.test", "block", None)]
    result = run_url_filter(
        spark, [*((url, START) for url in blocked_by_url), ("bad.test/", None)], rules
    )
    expected = [
        (*pair, "mine") for pair in [*blocked_by_url.items(), ("bad.test/", False)]
    ]
    assert_rows(result.select("url", "blocked", "pattern"), expected)


def test_empty_tables(spark):
    assert rows(run_url_filter(spark, [("a.test", START)], []).select("blocked")) == [
        (False,)
    ]
    assert rows(run_url_filter(spark, [], [("a.test", "block", START)])) == []
