"""Graph and rating jobs against brute-force versions on small inputs built here."""

import datetime as dt

import numpy as np
import pandas as pd

from pitchside.operators.graph import connected_components


def test_components_match_union_find(spark):
    edges = [("tm:1", "code:5"), ("tm:2", "code:5"), ("tm:3", "code:7"), ("tm:4", "code:8"),
             ("tm:4", "code:9"), ("tm:5", "code:9"), ("tm:6", "code:99"), ("tm:7", "code:99"), ("tm:2", "code:99")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(ns) for ns in groups.values() for n in ns}
    assert got == want
