"""Influence between accounts: handles matched to ids, ranks against a dense solution."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest

from postlens.operators import graph as gr
from postlens.plans import graph
from postlens.sources.search_responses import response_users


def dense_ranks(edges, damping=0.85):
    names = sorted({x for edge in edges for x in edge})
    at, n = {x: i for i, x in enumerate(names)}, len(names)
    moves = np.zeros((n, n))
    for src, dst in edges:
        moves[at[dst], at[src]] += 1
    made = moves.sum(axis=0)
    moves = np.where(made > 0, moves / np.maximum(made, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def check_influence(rows, edges):
    expected = dense_ranks(edges)
    mentioners = Counter(dst for _, dst in set(edges))
    assert {r.account_id: r.mentioners for r in rows} == {x: mentioners[x] for x in expected}
    assert {r.account_id: r.influence for r in rows} == pytest.approx(expected, rel=1e-4)
    assert sum(r.influence for r in rows) == pytest.approx(1)


def test_influence_solves_the_rank_equation(spark):
    rng = np.random.default_rng(1)
    # A chain, a closed pair, a hub, self-mentions, parallel edges and accounts that mention nobody.
    edges = [(f"c{i}", f"c{i + 1}") for i in range(12)] + [("p", "q"), ("q", "p"), ("s", "s")] + [(f"f{i}", "hub") for i in range(40)]
    edges += [(f"a{rng.integers(15)}", f"a{rng.integers(30)}") for _ in range(120)]
    check_influence(gr.account_influence(spark.createDataFrame(edges, "src string, dst string")).collect(), edges)


def test_no_edges(spark):
    assert gr.account_influence(spark.createDataFrame([], "src string, dst string")).collect() == []


def test_names_belong_to_the_user_fetched_last(spark):
    users = [("1", "Ann", 1), ("2", "ANN", 2), ("3", "bob", 1), ("4", "Bob", 1), ("9", "carl", 1)]
    edges = [("7", "@ann"), ("7", "@aNN"), ("7", "@BOB"), ("7", "@nobody"), ("9", "@carl")]
    found = gr.account_edges(spark.createDataFrame(edges, "src string, dst string"),
                             spark.createDataFrame(users, "id string, username string, fetched_at int"))
    assert sorted(tuple(r) for r in found.collect()) == [("7", "2"), ("7", "2"), ("7", "4"), ("9", "9")]


def test_user_records_of_readable_pages(spark):
    body = json.dumps({"data": [], "includes": {"users": [{"id": "1", "username": "ann", "name": "A"}, {"id": "2"}, {"username": "x"}, None]}})
    pages = [(1, 200, body), (2, 429, body), (3, 200, body[:-3]), (4, 200, '{"meta": {"result_count": 0}}'), (5, 200, None)]
    rows = spark.createDataFrame(pages, "fetched_at int, http_status int, body string")
    assert [tuple(r) for r in response_users(rows).collect()] == [(1, "1", "ann")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_influence_of_the_feed(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    owner = {}
    for r in sorted(spark.read.parquet(f"{base}/search_pages.parquet").where("http_status = 200").collect(), key=lambda r: r.fetched_at):
        try:
            page = json.loads(r.body or "")
        except ValueError:
            continue
        owner |= {u["username"].lower(): u["id"] for u in page.get("includes", {}).get("users", [])}
    latest = {}
    for r in graph.current_posts(spark, base, "author_id", "text").select("id", "author_id", "text").collect():
        latest[r.id] = r
    mentions = graph.gr.mention_edges(spark.createDataFrame(list(latest.values())), keep=()).collect()
    edges = [(r.src, owner[r.dst[1:].lower()]) for r in mentions if r.dst[1:].lower() in owner]
    check_influence(graph.account_influence(spark, base).collect(), edges)
