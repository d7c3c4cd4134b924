"""Country-level network measures: PageRank centrality, spheres of trade and
economic complexity.

Spark does the data-heavy part: it reduces the flows of each year to a
country-by-country edge list (PageRank, spheres) or a country-by-product 0/1 matrix
(complexity). Both are bounded by the nomenclature, not by the flow volume:
at most countries^2 edges and countries x products cells per year, whatever
the number of flows. Each year's reduced matrix is then solved exactly with
numpy inside `applyInPandas`, one year per group, years in parallel.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.values import all_not_null, is_finite
from tradelens.operators.rankings import top_n

# Functions that run on executors travel with the tasks, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("country", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)
_DENSITY_SCHEMA = "year int, country int, product string, density double"
# Products whose proximities to all others are held at once.
_PRODUCTS_AT_ONCE = 512
_SPHERE_SCHEMA = "year int, country int, main_market int, hub int, distance int"
_ECI_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("country", T.IntegerType()),
        T.StructField("eci", T.DoubleType()),
    ]
)


def trade_edges(flows: DataFrame) -> DataFrame:
    """(year, exporter, importer, weight): summed value of finite, positive
    flows between two different countries."""
    kept = flows.where(
        all_not_null("year", "exporter", "importer")
        & (F.col("exporter") != F.col("importer"))
        & is_finite(F.col("value"))
        & (F.col("value") > 0)
    )
    return kept.groupBy("year", "exporter", "importer").agg(F.sum("value").alias("weight"))


def _pagerank_year(edges: pd.DataFrame, damping: float) -> pd.DataFrame:
    year = int(edges["year"].iloc[0])
    nodes = np.union1d(edges["exporter"].to_numpy(), edges["importer"].to_numpy())
    n = len(nodes)
    src = np.searchsorted(nodes, edges["exporter"].to_numpy())
    dst = np.searchsorted(nodes, edges["importer"].to_numpy())
    weights = np.zeros((n, n))
    np.add.at(weights, (src, dst), edges["weight"].to_numpy(dtype=float))
    out_weight = weights.sum(axis=1)
    # transition[b, a]: probability of moving from a to b.
    transition = np.where(out_weight[None, :] > 0, weights.T / np.where(out_weight > 0, out_weight, 1.0)[None, :], 1.0 / n)
    system = np.eye(n) - damping * transition
    scores = np.linalg.solve(system, np.full(n, (1.0 - damping) / n))
    scores = scores / scores.sum()
    return pd.DataFrame({"year": year, "country": nodes.astype("int32"), "score": scores})


def trade_network_pagerank(flows: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of each country in its year's value-weighted trade network.

    Each year is solved exactly in one task (a linear solve, not a truncated
    iteration). Countries without exports spread their score evenly.
    """
    return trade_edges(flows).groupBy("year").applyInPandas(
        lambda pdf: _pagerank_year(pdf, damping), schema=_SCORE_SCHEMA
    )


def _spheres_of_year(edges: pd.DataFrame) -> pd.DataFrame:
    countries = np.union1d(edges["exporter"], edges["importer"])
    exporter, importer = (np.searchsorted(countries, edges[side]) for side in ("exporter", "importer"))
    # Whole USD, so that the order of adding doesn't decide between equal sums.
    sizes = np.floor(np.bincount(importer, edges["weight"], len(countries)) + 0.5)
    sent = np.floor(edges["weight"].to_numpy() + 0.5)

    order = np.lexsort((importer, -sent, exporter))
    sellers, first = np.unique(exporter[order], return_index=True)
    market = np.full(len(countries), -1)
    market[sellers] = importer[order][first]

    own = np.arange(len(countries))
    larger = (sizes[market] > sizes) | ((sizes[market] == sizes) & (market < own))
    depends = (market >= 0) & larger
    hub, distance = np.where(depends, market, own), depends.astype(int)
    # Markets only get larger on the way, so it ends. Each pass doubles the links followed.
    while (hub[hub] != hub).any():
        distance, hub = distance + distance[hub], hub[hub]
    return pd.DataFrame(
        {
            "year": edges["year"].iloc[0],
            "country": countries,
            "main_market": pd.Series(countries[market], dtype="Int32").mask(market < 0),
            "hub": countries[hub],
            "distance": distance,
        }
    )


def trade_spheres(flows: DataFrame) -> DataFrame:
    """The large market that each country's trade ultimately depends on, per year.

    A country depends on the importer to which it sends most, its main market, if
    that imports more than itself. Following this from market to market leads to a
    hub, which depends on none. `distance` counts the steps, 0 for hubs. Of equal
    amounts, the lower country code counts as larger.
    """
    return trade_edges(flows).groupBy("year").applyInPandas(lambda pdf: _spheres_of_year(pdf), _SPHERE_SCHEMA)


def _eci_year(cells: pd.DataFrame, tolerance: float = 1e-9) -> pd.DataFrame:
    year = int(cells["year"].iloc[0])
    empty = pd.DataFrame({"year": pd.Series(dtype="int32"), "country": pd.Series(dtype="int32"), "eci": pd.Series(dtype=float)})
    countries, c_idx = np.unique(cells["country"].to_numpy(), return_inverse=True)
    _, p_idx = np.unique(cells["product"].to_numpy(), return_inverse=True)
    if len(countries) < 2:
        return empty
    m = np.zeros((len(countries), p_idx.max() + 1))
    m[c_idx, p_idx] = 1.0
    diversity = m.sum(axis=1)
    ubiquity = m.sum(axis=0)
    # W = D_c^-1 M D_p^-1 M^T is similar to the symmetric
    # S = D_c^-1/2 M D_p^-1 M^T D_c^-1/2, which has the same eigenvalues.
    scaled = m / np.sqrt(diversity)[:, None] / np.sqrt(ubiquity)[None, :]
    values, vectors = np.linalg.eigh(scaled @ scaled.T)
    second = values[-2]
    scale = max(1.0, abs(second))
    below = values[-3] if len(values) > 2 else -np.inf
    if abs(values[-1] - second) <= tolerance * scale or abs(second - below) <= tolerance * scale:
        return empty
    eigenvector = vectors[:, -2] / np.sqrt(diversity)
    std = eigenvector.std()
    if std == 0:
        return empty
    eci = (eigenvector - eigenvector.mean()) / std
    if np.corrcoef(eci, diversity)[0, 1] < 0:
        eci = -eci
    return pd.DataFrame({"year": year, "country": countries.astype("int32"), "eci": eci})


def _advantages(rca: DataFrame) -> DataFrame:
    """What each country exports with a comparative advantage, per year."""
    at_least_one = (F.col("rca") >= 1) & ~F.isnan("rca")
    return rca.where(at_least_one).select("year", "country", "product")


def economic_complexity(rca: DataFrame) -> DataFrame:
    """Economic complexity index per year and country from RCA >= 1 exports.

    `rca` has (year, country, product, rca); cells with rca of at least 1 form
    the 0/1 country-product matrix of each year.
    """
    cells = _advantages(rca)
    return cells.groupBy("year").applyInPandas(lambda pdf: _eci_year(pdf), schema=_ECI_SCHEMA)


def _densities_of_year(cells: pd.DataFrame) -> pd.DataFrame:
    """How close each product that a country doesn't export competitively is to
    those that it does: the share of the product's proximities that they have."""
    countries, row = np.unique(cells["country"].to_numpy(), return_inverse=True)
    products, column = np.unique(cells["product"].to_numpy(object), return_inverse=True)
    exports = np.zeros((len(countries), len(products)))
    exports[row, column] = 1
    exporters = exports.sum(axis=0)
    parts = []
    for first in range(0, len(products), _PRODUCTS_AT_ONCE):
        some = slice(first, first + _PRODUCTS_AT_ONCE)
        proximity = exports[:, some].T @ exports / np.maximum(exporters[some, None], exporters)
        own = np.arange(len(proximity))
        proximity[own, first + own] = 0
        reach = proximity.sum(axis=1)
        near = exports @ proximity.T
        country, product = np.nonzero((exports[:, some] == 0) & (near > 0))
        density = np.round(near[country, product] / reach[product], 9)
        parts.append(pd.DataFrame({"country": countries[country], "product": products[first + product], "density": density}))
    found = pd.concat(parts)
    found.insert(0, "year", cells["year"].iloc[0])
    return found


def export_opportunities(rca: DataFrame, n: int = 10) -> DataFrame:
    """The n products that each country is best placed to export next, per year.

    Two products are close when the countries with a comparative advantage in one
    (`rca` of at least 1) mostly have it in the other. Spark reduces the flows to a
    country x product matrix per year, each year's proximities are computed from it
    in blocks of products, and Spark ranks the results.
    """
    cells = _advantages(rca)
    densities = cells.groupBy("year").applyInPandas(lambda pdf: _densities_of_year(pdf), _DENSITY_SCHEMA)
    ranked = top_n(densities, ["year", "country"], [F.desc("density"), F.asc("product")], n)
    return ranked.select("year", "country", "rank", "product", "density")
