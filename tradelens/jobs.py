"""Runnable jobs: each takes a session and the folder of input tables.

A job reads the tables it needs from `root` (one `<name>.parquet` per table,
see `tradelens.sources.tables`), runs one analysis, and returns the result
as a DataFrame. Jobs that publish or store data do so as part of the run and
return what they published.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.config import DEFAULT_REVISION
from tradelens.operators import clusters, histories, indicators, network, prices, quality, rankings
from tradelens.operators.lookups import decode_countries, decode_products
from tradelens.operators.totals import country_trade_totals as _country_totals
from tradelens.operators.totals import product_trade_totals as _product_totals
from tradelens.operators import releases as release_ops
from tradelens.plans import pipeline, summaries
from tradelens.session import store_root
from tradelens.sources import landing, releases
from tradelens.sources.releases import RunError
from tradelens.streaming import landing as streams
from tradelens.sinks.warehouse import publish_and_read, write_version
from tradelens.sources.tables import (
    read_country_codes,
    read_downloaded_files,
    read_landed_lines,
    read_product_codes,
    read_release_archives,
    read_trade_flows,
    table_path,
)


# --- the two published summaries and their coded forms ---------------------------------


def trade_summary_per_country(
    spark: SparkSession,
    root: str,
    revision: str = DEFAULT_REVISION,
    table: str = "trade_summary_per_country",
    format: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish exports, imports and balance per year and country name."""
    flows = read_trade_flows(spark, root, revision)
    result = summaries.trade_summary_per_country(flows, read_country_codes(spark, root))
    return publish_and_read(spark, result, table, format, options)


def trade_by_hs_code(
    spark: SparkSession,
    root: str,
    revision: str = DEFAULT_REVISION,
    table: str = "trade_by_hs_code",
    format: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish exports and imports per year, country name and product label."""
    flows = read_trade_flows(spark, root, revision)
    result = summaries.trade_by_hs_code(
        flows, read_country_codes(spark, root), read_product_codes(spark, root, revision)
    )
    return publish_and_read(spark, result, table, format, options)


def country_trade_totals(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """The country summary on codes: unique (year, country) rows, no names."""
    return _country_totals(read_trade_flows(spark, root, revision)).select(
        "year", "country", "total_exported_value", "total_imported_value", "trade_deficit"
    )


def product_trade_totals(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """The product summary on codes, before names and labels."""
    return _product_totals(read_trade_flows(spark, root, revision))


def deficit_countries(
    spark: SparkSession, root: str, revision: str = DEFAULT_REVISION, year: int | None = None
) -> DataFrame:
    """Country-years whose imports exceed their exports (balance below 0)."""
    flows = read_trade_flows(spark, root, revision, years=None if year is None else [year])
    totals = country_trade_totals_from(flows)
    return totals.where(F.col("trade_deficit") < 0)


def country_trade_totals_from(flows: DataFrame) -> DataFrame:
    return _country_totals(flows).select(
        "year", "country", "total_exported_value", "total_imported_value", "trade_deficit"
    )


def trade_summary_for_year(
    spark: SparkSession, root: str, year: int = 2021, revision: str = DEFAULT_REVISION
) -> DataFrame:
    """The country summary of one year; only that year's flows are read."""
    flows = read_trade_flows(spark, root, revision, years=[year])
    return summaries.trade_summary_per_country(flows, read_country_codes(spark, root))


def trade_summary_all_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The country summary of every revision, in one pass, tagged by revision."""
    flows = read_trade_flows(spark, root, revision=None, with_revision=True)
    return summaries.trade_summary_by_revision(flows, read_country_codes(spark, root))


# --- leader boards ----------------------------------------------------------------------


def _flows(spark: SparkSession, root: str, revision: str) -> DataFrame:
    return read_trade_flows(spark, root, revision)


def top_exporters(spark: SparkSession, root: str, n: int = 10, revision: str = DEFAULT_REVISION) -> DataFrame:
    """The n leading exporters of each product and year."""
    return rankings.top_exporters(_flows(spark, root, revision), n)


def top_importers(spark: SparkSession, root: str, n: int = 10, revision: str = DEFAULT_REVISION) -> DataFrame:
    """The n leading importers of each product and year."""
    return rankings.top_importers(_flows(spark, root, revision), n)


def _named(top: DataFrame, spark: SparkSession, root: str, revision: str, total: str) -> DataFrame:
    named = decode_countries(top, read_country_codes(spark, root), name_col="country_name", keep_code=True)
    labelled = decode_products(named, read_product_codes(spark, root, revision), keep_code=True)
    return labelled.select("year", "product", "rank", "country", "country_name", "HS_code", total)


def top_exporters_named(spark: SparkSession, root: str, n: int = 10, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Leading exporters with country names and product labels attached."""
    top = rankings.top_exporters(_flows(spark, root, revision), n)
    return _named(top, spark, root, revision, "total_exported_value")


def top_importers_named(spark: SparkSession, root: str, n: int = 10, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Leading importers with country names and product labels attached."""
    top = rankings.top_importers(_flows(spark, root, revision), n)
    return _named(top, spark, root, revision, "total_imported_value")


def leading_exporters(spark: SparkSession, root: str, n: int = 10, revision: str = DEFAULT_REVISION) -> DataFrame:
    """The n largest exporters of each year and their world share."""
    return rankings.leading_exporters(_flows(spark, root, revision), n)


def leading_products(spark: SparkSession, root: str, n: int = 10, revision: str = DEFAULT_REVISION) -> DataFrame:
    """The n most traded products of each year."""
    return rankings.leading_products(_flows(spark, root, revision), n)


def top_partners(spark: SparkSession, root: str, n: int = 5, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Each exporter's n main destinations per year."""
    return rankings.top_partners(_flows(spark, root, revision), n)


def balance_ranking(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Countries ranked by trade balance within each year."""
    return rankings.balance_ranking(_flows(spark, root, revision))


# --- indicators ---------------------------------------------------------------------------


def bilateral_balance(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Trade between each pair of countries per year and its balance."""
    return indicators.bilateral_balance(_flows(spark, root, revision))


def product_trade_balance(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Net exports per year, country and product."""
    return indicators.product_trade_balance(_flows(spark, root, revision))


def product_concentration(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Herfindahl-Hirschman index of exports over products."""
    return indicators.product_concentration(_flows(spark, root, revision))


def chapter_concentration(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Herfindahl-Hirschman index of exports over two-digit chapters."""
    return indicators.chapter_concentration(_flows(spark, root, revision))


def intra_industry_trade(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """How much of each country's trade goes both ways within a product."""
    return indicators.intra_industry_trade(_flows(spark, root, revision))


def category_trade(
    spark: SparkSession, root: str, word: str = "coffee", revision: str = DEFAULT_REVISION
) -> DataFrame:
    """Exports and imports per year and country of the goods named by a word."""
    products = read_product_codes(spark, root, revision)
    return indicators.category_trade(_flows(spark, root, revision), products, word)


def export_growth_sources(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Export growth from world demand, product mix and market share."""
    return indicators.export_growth_sources(_flows(spark, root, revision))


def export_opportunities(
    spark: SparkSession, root: str, n: int = 10, revision: str = DEFAULT_REVISION
) -> DataFrame:
    """The n products each country is best placed to export next."""
    rca = indicators.revealed_comparative_advantage(_flows(spark, root, revision))
    return network.export_opportunities(rca, n)


def estimate_missing_quantities(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """All flows, with missing quantities estimated from unit values."""
    return indicators.estimate_missing_quantities(_flows(spark, root, revision))


def partner_concentration(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Herfindahl-Hirschman index of exports over destinations."""
    return indicators.partner_concentration(_flows(spark, root, revision))


def new_export_products(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Products newly exported in a year (the extensive margin)."""
    return indicators.new_export_products(_flows(spark, root, revision))


def export_growth(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Year-over-year growth of each country's exports."""
    return indicators.export_growth(_flows(spark, root, revision))


def import_growth(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Year-over-year growth of each country's imports."""
    return indicators.import_growth(_flows(spark, root, revision))


def world_market_share(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Each exporter's share of world exports of a product."""
    return indicators.world_market_share(_flows(spark, root, revision))


def revealed_comparative_advantage(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Balassa index per country, product and year."""
    return indicators.revealed_comparative_advantage(_flows(spark, root, revision))


def economic_complexity(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Economic complexity index per country and year."""
    rca = indicators.revealed_comparative_advantage(_flows(spark, root, revision))
    return network.economic_complexity(rca)


def trade_network_pagerank(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """PageRank of countries in each year's trade network."""
    return network.trade_network_pagerank(_flows(spark, root, revision))


def trade_spheres(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """The large market that each country's trade depends on, per year."""
    return network.trade_spheres(_flows(spark, root, revision))


def trade_link_survival(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """How long each country's new export links last."""
    return histories.trade_link_survival(_flows(spark, root, revision))


def linked_export_history(spark: SparkSession, root: str) -> DataFrame:
    """Each country's exports over all revisions, as one series."""
    flows = read_trade_flows(spark, root, revision=None, with_revision=True)
    return histories.linked_export_history(flows)


def terms_of_trade(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Change of each country's export prices against its import prices."""
    return prices.terms_of_trade(_flows(spark, root, revision))


def trade_by_hs_chapter(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Exports and imports per year, country and two-digit chapter."""
    return indicators.trade_by_hs_chapter(_flows(spark, root, revision))


def unit_values(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Average unit value of each product per year."""
    return indicators.unit_values(_flows(spark, root, revision))


def world_trade_by_year(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """World exports and imports per year and their gap."""
    return indicators.world_trade_by_year(_flows(spark, root, revision))


def supplier_dependence(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Each importer's reliance on its largest supplier per product."""
    return indicators.supplier_dependence(_flows(spark, root, revision))


def export_trend_forecast(
    spark: SparkSession, root: str, forecast_year: int = 2024, revision: str = DEFAULT_REVISION
) -> DataFrame:
    """Straight-line trend of each exporter's totals and next year's forecast."""
    return indicators.export_trend_forecast(_flows(spark, root, revision), forecast_year)


def approx_product_counts(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Estimated number of distinct products per exporter and year."""
    return indicators.approx_product_counts(_flows(spark, root, revision))


def approx_value_quantiles(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Estimated median and 90th percentile of flow values per product."""
    return indicators.approx_value_quantiles(_flows(spark, root, revision))


def exporter_similarity_clusters(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Clusters of countries with alike export baskets, per year."""
    return clusters.exporter_similarity_clusters(_flows(spark, root, revision))


def compare_revisions(
    spark: SparkSession,
    root: str,
    old: str = "HS12",
    new: str = "HS17",
    first_year: int = 2017,
    last_year: int = 2023,
) -> DataFrame:
    """Each country's exports under two revisions over shared years."""
    old, new = releases.require_revision(old), releases.require_revision(new)
    flows = read_trade_flows(
        spark, root, revision=None, years=list(range(first_year, last_year + 1)), with_revision=True
    ).where(F.col("revision").isin(old, new))
    return indicators.compare_revisions(flows, old, new)


# --- data checks --------------------------------------------------------------------------


def unit_value_outliers(
    spark: SparkSession, root: str, limit: float = 3.5, least: int = 10, revision: str = DEFAULT_REVISION
) -> DataFrame:
    """Flows at an unlikely price, to check before publishing."""
    return prices.unit_value_outliers(_flows(spark, root, revision), limit, least)


def unknown_codes(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Codes used by flows that the lookups cannot name."""
    return quality.unknown_codes(
        _flows(spark, root, revision), read_country_codes(spark, root), read_product_codes(spark, root, revision)
    )


def lookup_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes listed more than once in a lookup."""
    return quality.lookup_key_conflicts(
        read_country_codes(spark, root), read_product_codes(spark, root, revision=None)
    )


def repeated_flow_keys(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Flow keys stored on more than one row."""
    return quality.repeated_flow_keys(_flows(spark, root, revision))


def flow_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Completeness profile per revision and year."""
    flows = read_trade_flows(spark, root, revision=None, with_revision=True)
    return quality.flow_table_profile(flows)


def reconcile_product_totals(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Country-years whose product totals do not add up."""
    return quality.reconcile_product_totals(_flows(spark, root, revision))


def revision_code_changes(spark: SparkSession, root: str, old: str = "HS12", new: str = "HS17") -> DataFrame:
    """Product codes added or dropped between two revisions."""
    old, new = releases.require_revision(old), releases.require_revision(new)
    products = read_product_codes(spark, root, revision=None)
    return quality.revision_code_changes(products, old, new)


# --- landing area, releases and loads -------------------------------------------------------

# Year the release search starts from when a job is not given an archive.
AS_OF_YEAR = 2025


def _release_archive(
    spark: SparkSession,
    root: str,
    archive: str | None,
    revision: str = DEFAULT_REVISION,
    policy: str = "first",
) -> str:
    """`archive` if given, else the archive the release search chooses for
    the revision as of `AS_OF_YEAR` under `policy`."""
    if archive is not None:
        return archive
    chosen = releases.chosen_archive(spark, read_release_archives(spark, root), revision, AS_OF_YEAR, policy)
    return chosen[1]


def _previous_archive(spark: SparkSession, root: str, archive: str) -> str:
    """The usable archive of the same revision whose release comes right before
    that of `archive`."""
    current = _archive_row(spark, root, archive)
    usable = releases.usable_releases(read_release_archives(spark, root), current["revision"])
    earlier = [path for release, path in usable if release < current["release"]]
    if not earlier:
        raise RunError(f"no release of {current['revision']} before {current['release']}")
    return earlier[-1]


def _release_pair(spark: SparkSession, root: str, old: str | None, new: str | None) -> tuple[str, str]:
    """(old, new): by default the latest release and the one before it."""
    new = _release_archive(spark, root, new, policy="latest")
    return (old or _previous_archive(spark, root, new)), new


def _archive_row(spark: SparkSession, root: str, archive: str):
    rows = read_release_archives(spark, root).where(F.col("path") == archive).collect()
    if not rows:
        raise RunError(f"archive {archive} has not landed")
    return rows[0]


def dedupe_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landing area with each archive line once, as first landed."""
    return landing.dedupe_landed_lines(read_landed_lines(spark, root))


def validate_revision(spark: SparkSession, root: str, revision: str | None = None) -> DataFrame:
    """Each landed archive's revision folder checked against the allowed
    seven; a run asked for any other revision stops before reading data."""
    releases.require_revision(revision)
    return releases.validate_revision(read_release_archives(spark, root))


def select_release(spark: SparkSession, root: str, as_of_year: int = 2025) -> DataFrame:
    """The release each allowed revision would load, under both policies."""
    return releases.select_release(spark, read_release_archives(spark, root), as_of_year)


def extract_archive(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Check one archive, land its top-level CSV members in the folder of
    its own revision and release, and list them with their line counts."""
    archive = _release_archive(spark, root, archive)
    row = _archive_row(spark, root, archive)
    dest = pipeline.landed_path(store_root(spark), row["revision"], row["release"])
    landed = pipeline.land_archive(read_release_archives(spark, root), read_landed_lines(spark, root), archive, dest)
    return releases.archive_members(landed, archive).select("archive", "member", "lines", "first_line")


def ingest_flows(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Load one archive's flow lines into its revision's fact table."""
    archive = _release_archive(spark, root, archive)
    row = _archive_row(spark, root, archive)
    path = pipeline.revision_path(store_root(spark), row["revision"])
    version = pipeline.ingest_flows(read_landed_lines(spark, root, archive), archive, path)
    return pipeline.read_stored_flows(spark, version)


def read_country_codes_member(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """The archive's country list as (country_code, country_name)."""
    archive = _release_archive(spark, root, archive)
    return landing.archive_country_codes(read_landed_lines(spark, root, archive), archive)


def read_product_codes_member(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """The archive's product list with each product's label."""
    archive = _release_archive(spark, root, archive)
    return landing.archive_product_codes(read_landed_lines(spark, root, archive), archive)


def quarantine_flow_lines(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Strict load of one archive: passing lines to the fact table, failing
    lines with their reason to a quarantine table, which is returned."""
    archive = _release_archive(spark, root, archive)
    row = _archive_row(spark, root, archive)
    store = store_root(spark)
    quarantine = f"{store}/quarantine/revision={row['revision']}/release={row['release']}"
    lines = read_landed_lines(spark, root, archive)
    return pipeline.strict_ingest(lines, archive, pipeline.revision_path(store, row["revision"]), quarantine)


def refresh_trade_tables(
    spark: SparkSession,
    root: str,
    revision: str | None = None,
    as_of_year: int = 2025,
    policy: str = "first",
) -> DataFrame:
    """The yearly run for one revision, from landed archive to both tables.

    The revision is checked before any table is opened."""
    revision = releases.require_revision(revision)
    return pipeline.refresh_trade_tables(
        spark,
        read_release_archives(spark, root),
        read_landed_lines(spark, root),
        store_root(spark),
        revision=revision,
        as_of_year=as_of_year,
        policy=policy,
    )


def publish_dashboard_tables(
    spark: SparkSession,
    root: str,
    place: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    revision: str | None = None,
    as_of_year: int = 2025,
    policy: str = "first",
    n: int = 10,
) -> DataFrame:
    """Load a landed release and publish the dashboard's views of it outside the
    catalog: in the folder `place` (by default in the store), or where `options`
    say for formats that are not files."""
    store = store_root(spark)
    return pipeline.publish_dashboard_tables(
        read_release_archives(spark, root), read_landed_lines(spark, root), store, place or f"{store}/dashboard",
        format, options, revision=releases.require_revision(revision), as_of_year=as_of_year, policy=policy, n=n,
    )


def refresh_from_zip_folder(spark: SparkSession, root: str, folder: str = "downloads/HS17") -> DataFrame:
    """The yearly run straight from a download folder holding one release ZIP;
    the folder's last part is the revision."""
    return pipeline.refresh_from_downloads(spark, read_downloaded_files(spark, root), folder, store_root(spark))


def ingest_all_revisions(
    spark: SparkSession, root: str, as_of_year: int = 2025, policy: str = "first"
) -> DataFrame:
    """Load the chosen release of every allowed revision, tagged by revision."""
    loaded, _ = pipeline.ingest_all_revisions(
        spark, read_release_archives(spark, root), read_landed_lines(spark, root), store_root(spark),
        as_of_year=as_of_year, policy=policy,
    )
    return loaded


def trade_summary_latest_release(
    spark: SparkSession, root: str, revision: str = DEFAULT_REVISION, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """A preview of the country summary from the latest release."""
    return pipeline.preview_release(
        read_release_archives(spark, root), read_landed_lines(spark, root), revision, as_of_year, "latest"
    )


def switch_to_latest_release(
    spark: SparkSession, root: str, revision: str = DEFAULT_REVISION, as_of_year: int = AS_OF_YEAR, limit: float = 0.1
) -> DataFrame:
    """Take the latest release live if its yearly totals stay close to those of
    the release in use; returns the comparison."""
    return pipeline.switch_to_latest_release(
        read_release_archives(spark, root), read_landed_lines(spark, root), store_root(spark), revision, as_of_year, limit
    )


def flow_value_history(spark: SparkSession, root: str, revision: str = DEFAULT_REVISION) -> DataFrame:
    """Every flow's value through a revision's releases."""
    usable = releases.usable_releases(read_release_archives(spark, root), releases.require_revision(revision))
    return release_ops.flow_value_history(_flows_of(spark, root, [path for _, path in usable]), usable)


def _flows_of(spark: SparkSession, root: str, archives: list[str]) -> DataFrame:
    """The flows of several archives, tagged by archive."""
    lines = read_landed_lines(spark, root).where(F.col("archive").isin(archives))
    return landing.flows_of_lines(lines.where(landing.top_level_csv(prefix="BACI")), keep=("archive",))


def release_total_changes(
    spark: SparkSession, root: str, old: str | None = None, new: str | None = None
) -> DataFrame:
    """How each country's yearly totals move between two releases (by
    default the latest release of HS17 and the one landed before it)."""
    old, new = _release_pair(spark, root, old, new)
    return release_ops.release_total_changes(_flows_of(spark, root, [old, new]), old, new)


def release_diff(
    spark: SparkSession, root: str, old: str | None = None, new: str | None = None
) -> DataFrame:
    """Flows added, removed or revised by a new release."""
    old, new = _release_pair(spark, root, old, new)
    return release_ops.release_diff(_flows_of(spark, root, [old, new]), old, new)


RELOADED_YEARS = (2022, 2023)


def _reload(
    spark: SparkSession, root: str, archive: str | None, years: tuple[int, ...] | None, revision: str
) -> tuple[DataFrame, str]:
    """New flows for a partial reload, by default those of the latest release, and
    the folder of a new version of the stored table that holds the current flows."""
    archive = _release_archive(spark, root, archive, revision, policy="latest")
    new = pipeline.new_release_flows(read_landed_lines(spark, root, archive), archive, years)
    path = pipeline.revision_path(store_root(spark), revision)
    return new, write_version(read_trade_flows(spark, root, revision), path, rebalance=True)


def replace_year_partitions(
    spark: SparkSession,
    root: str,
    archive: str | None = None,
    years: tuple[int, ...] = RELOADED_YEARS,
    revision: str = DEFAULT_REVISION,
) -> DataFrame:
    """Reload chosen years of a new release into the stored fact table."""
    new, stored = _reload(spark, root, archive, years, revision)
    return pipeline.replace_year_partitions(spark, new, stored)


def upsert_release_flows(
    spark: SparkSession, root: str, archive: str | None = None, revision: str = DEFAULT_REVISION
) -> DataFrame:
    """Merge a new release into the stored fact table by flow key."""
    new, stored = _reload(spark, root, archive, None, revision)
    return pipeline.upsert_release_flows(spark, new, stored)


def refresh_summary_for_new_release(
    spark: SparkSession,
    root: str,
    archive: str | None = None,
    years: tuple[int, ...] = RELOADED_YEARS,
    revision: str = DEFAULT_REVISION,
    table: str = "trade_summary_per_country",
) -> DataFrame:
    """Reload chosen years of a new release, and recompute only those years of the
    published country summary."""
    published = trade_summary_per_country(spark, root, revision, table)
    new, stored = _reload(spark, root, archive, years, revision)
    return pipeline.refresh_country_summary(spark, published, new, stored, read_country_codes(spark, root), table)


# --- streams ---------------------------------------------------------------------------------


def _stream_folder(spark: SparkSession, root: str, job: str, archive: str = "") -> str:
    """Where a stream over the landing area in `root` keeps its progress and result
    from one run to the next. A landing area that is a single file starts a new
    stream when the file is replaced."""
    landed = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "landed_lines"))
    status = landed.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(landed)
    changed = f"{status.getLen()} {status.getModificationTime()}" if status.isFile() else ""
    name = hashlib.sha256(f"{status.getPath().toString()} {changed} {archive}".encode()).hexdigest()
    return f"{store_root(spark)}/streams/{job}/{name[:24]}"


def stream_ingest_flows(
    spark: SparkSession, root: str, archive: str | None = None, folder: str | None = None
) -> DataFrame:
    """Ingest an archive's flow lines as they land; returns the fact table once
    the stream has caught up with the landing area.

    The table (`flows`) and the stream's progress (`checkpoint`) are in `folder`,
    by default one of the store's own for this archive and landing area. The next
    run goes on from there, also after a stop in the middle of a batch."""
    archive = _release_archive(spark, root, archive)
    folder = folder or _stream_folder(spark, root, "flows", archive)
    lines = streams.landed_stream(spark, table_path(root, "landed_lines"))
    streams.run_until_caught_up(
        streams.stream_ingest_flows(lines, archive, f"{folder}/flows", f"{folder}/checkpoint")
    )
    return streams.read_ingested(spark, f"{folder}/flows")


def stream_country_totals(
    spark: SparkSession, root: str, archive: str | None = None, folder: str | None = None
) -> DataFrame:
    """Running export and import totals per year and country while lines land.
    `folder` is as in `stream_ingest_flows`."""
    archive = _release_archive(spark, root, archive)
    folder = folder or _stream_folder(spark, root, "country_totals", archive)
    lines = streams.landed_stream(spark, table_path(root, "landed_lines"))
    streams.run_until_caught_up(
        streams.stream_country_totals(lines, archive, f"{folder}/totals", f"{folder}/checkpoint")
    )
    return streams.read_country_totals(spark, f"{folder}/totals")


def landing_progress(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Lines, re-landed copies and landing times per archive member. `folder` is as
    in `stream_ingest_flows`."""
    folder = folder or _stream_folder(spark, root, "landing_progress")
    lines = streams.landed_stream(spark, table_path(root, "landed_lines"))
    for query in streams.stream_landing_progress(lines, f"{folder}/progress", f"{folder}/checkpoint"):
        streams.run_until_caught_up(query)
    return streams.read_landing_progress(spark, f"{folder}/progress")
