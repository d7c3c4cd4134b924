"""Network scores, complexity, clusters and sketches against brute force."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tradelens import jobs
from tradelens.operators.network import economic_complexity, trade_edges
from tradelens.sources.tables import read_trade_flows


def test_pagerank_matches_power_iteration(spark, data_dir):
    root = f"{data_dir}/odd"
    scores = {(r["year"], r["country"]): r["score"] for r in jobs.trade_network_pagerank(spark, root).collect()}
    edges = defaultdict(dict)
    for r in trade_edges(read_trade_flows(spark, root)).collect():
        edges[r["year"]][(r["exporter"], r["importer"])] = r["weight"]
    for year, w in edges.items():
        nodes = sorted({a for a, _ in w} | {b for _, b in w})
        n = len(nodes)
        out = defaultdict(float)
        for (a, _), v in w.items():
            out[a] += v
        s = {c: 1.0 / n for c in nodes}
        for _ in range(300):
            dangling = sum(s[a] for a in nodes if out[a] == 0)
            nxt = {c: (1 - 0.85) / n + 0.85 * dangling / n for c in nodes}
            for (a, b), v in w.items():
                nxt[b] += 0.85 * s[a] * v / out[a]
            s = nxt
        for c in nodes:
            assert math.isclose(scores[(year, c)], s[c], rel_tol=1e-6)
        assert len([k for k in scores if k[0] == year]) == n


def test_complexity_matches_direct_eigenvectors(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    eci = {(r["year"], r["country"]): r["eci"] for r in jobs.economic_complexity(spark, root).collect()}
    rca = jobs.revealed_comparative_advantage(spark, root).where(F.col("rca") >= 1).collect()
    cells = defaultdict(set)
    for r in rca:
        cells[r["year"]].add((r["country"], r["product"]))
    checked = 0
    for year, pairs in cells.items():
        countries = sorted({c for c, _ in pairs})
        products = sorted({p for _, p in pairs})
        ci = {c: i for i, c in enumerate(countries)}
        pi = {p: i for i, p in enumerate(products)}
        m = np.zeros((len(countries), len(products)))
        for c, p in pairs:
            m[ci[c], pi[p]] = 1
        kc, kp = m.sum(1), m.sum(0)
        w = (m / kc[:, None]) @ (m / kp[None, :]).T
        values, vectors = np.linalg.eig(w)
        order = np.argsort(-values.real)
        if abs(values.real[order[1]] - values.real[order[2]]) < 1e-9:
            continue
        v = vectors[:, order[1]].real
        v = (v - v.mean()) / v.std()
        if np.corrcoef(v, kc)[0, 1] < 0:
            v = -v
        for c in countries:
            assert abs(eci[(year, c)] - v[ci[c]]) < 1e-6
        checked += 1
    assert checked > 0


def test_approximate_product_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {(r["year"], r["country"]): r["products"] for r in jobs.approx_product_counts(spark, root).collect()}
    flows = read_trade_flows(spark, root).where(F.col("year").isNotNull() & F.col("exporter").isNotNull() & F.col("product").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in flows.groupBy("year", "exporter").agg(F.countDistinct("product")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_quantiles_hold_a_near_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r["year"], r["product"]): r for r in jobs.approx_value_quantiles(spark, root).collect()}
    flows = read_trade_flows(spark, root).where(
        F.col("year").isNotNull() & F.col("product").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    )
    groups = defaultdict(list)
    for r in flows.select("year", "product", "value").collect():
        groups[(r[0], r[1])].append(r[2])
    assert got.keys() == groups.keys()
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key]["flows"] == n
        for q, col in ((0.5, "median"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_clusters_cover_every_basket_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = jobs.exporter_similarity_clusters(spark, root).collect()
    keys = [(r["year"], r["country"]) for r in rows]
    assert len(keys) == len(set(keys)) > 0
    assert all(0 <= r["cluster"] < 8 for r in rows)
    assert all(r["similarity"] is None or -1e-9 <= r["similarity"] <= 1 + 1e-9 for r in rows)
    again = jobs.exporter_similarity_clusters(spark, root).collect()
    assert {(r["year"], r["country"], r["cluster"]) for r in again} == {
        (r["year"], r["country"], r["cluster"]) for r in rows
    }


def test_complexity_of_a_year_with_many_cells(spark):
    # Country c exports products 0 to c, each cell repeated to make a long year.
    cells = [(c, p) for c in range(4) for p in range(c + 1)]
    small = spark.createDataFrame(cells, "country int, product int").selectExpr("2020 year", "country", "product", "1.0D rca")
    large = small.join(spark.range(2_000_001).select())
    expected = {r.country: r.eci for r in economic_complexity(small).collect()}
    scores = {r.country: r.eci for r in economic_complexity(large).collect()}
    assert scores.keys() == expected.keys() == {0, 1, 2, 3}
    assert all(math.isclose(scores[c], expected[c], abs_tol=1e-9) for c in scores)
