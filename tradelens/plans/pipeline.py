"""The yearly load: from landed archive lines to the stored fact table and the
published summaries, plus partial reloads of revised releases.

Store layout: one Parquet table under `<store>/flows`, partitioned by
`revision=<R>/year=<Y>`. A revision's folder is replaced as a whole by a full
load; a partial reload replaces only the year partitions it carries.
"""

from __future__ import annotations

import logging
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.config import FLOW_COLUMNS, FLOW_SCHEMA
from tradelens.functions.values import is_finite
from tradelens.operators import rankings
from tradelens.operators.totals import EXPORTED, IMPORTED, country_trade_totals
from tradelens.plans import summaries
from tradelens.sinks.warehouse import (
    latest_version,
    new_version,
    publish_and_read,
    publish_views,
    replace_years,
    switch_tables,
    write_version,
)
from tradelens.sources import downloads
from tradelens.sources.archives import find_archive, land_zip
from tradelens.sources.csv_files import raw_to_flows, read_raw_flows
from tradelens.sources.landing import (
    archive_country_codes,
    archive_flows,
    dedupe_landed_lines,
    line_checks,
    lookup_records,
    parse_flow_lines,
    top_level_csv,
)
from tradelens.sources.releases import (
    RunError,
    chosen_archive,
    require_complete,
    require_revision,
    select_release,
)

log = logging.getLogger(__name__)

FLOW_KEY = ["year", "exporter", "importer", "product"]


def revision_path(store: str, revision: str) -> str:
    """Folder of one revision's fact table inside the store."""
    return f"{store.rstrip('/')}/flows/revision={require_revision(revision)}"


def landed_path(store: str, revision: str, release: str) -> str:
    """Folder holding one release's landed members, never shared by releases."""
    return f"{store.rstrip('/')}/landed/revision={revision}/release={release}"


def read_stored_flows(spark: SparkSession, path: str) -> DataFrame:
    """A revision's stored fact table, `year` recovered from the folders."""
    return spark.read.schema(FLOW_SCHEMA).parquet(path).select(*FLOW_COLUMNS)


def revision_flows(spark: SparkSession, store: str, revision: str | None = None) -> DataFrame:
    """The stored flows of one allowed revision (HS17 when none is named)."""
    return read_stored_flows(spark, latest_version(spark, revision_path(store, require_revision(revision))))


def ingest_csv_flows(spark: SparkSession, csv_folder: str, store: str, revision: str | None = None) -> DataFrame:
    """Release CSV files to the revision's fact table: read every flow file
    by position, rename the columns, scale value to dollars, and store them as
    the revision's new version. A narrow job: no shuffle before the write."""
    path = revision_path(store, require_revision(revision))
    return read_stored_flows(spark, write_version(raw_to_flows(read_raw_flows(spark, csv_folder)), path))


def land_archive(archives: DataFrame, lines: DataFrame, archive: str, dest: str) -> DataFrame:
    """Store the distinct lines of the archive's top-level CSV members as a new
    version in `dest`, a folder of the archive's own revision and release, and
    return them. A missing or truncated archive, or one without such members, is
    refused."""
    require_complete(archives, archive)
    folder = new_version(dest)
    dedupe_landed_lines(lines.where((F.col("archive") == archive) & top_level_csv())).write.parquet(folder)
    landed = lines.sparkSession.read.parquet(folder)
    if landed.isEmpty():
        raise RunError(f"archive {archive} holds no top-level CSV member")
    return landed


def ingest_flows(lines: DataFrame, archive: str, store_path: str) -> str:
    """Store the archive's flows as the revision's new version; return its folder.

    The version stands for every year of the revision, also years missing from
    the new data; other revisions live in other folders and are untouched.
    """
    return write_version(archive_flows(lines, archive), store_path, rebalance=True)


def refresh_trade_tables(
    spark: SparkSession,
    archives: DataFrame,
    lines: DataFrame,
    store: str,
    revision: str | None = None,
    as_of_year: int = 2025,
    policy: str = "first",
    country_table: str = "trade_summary_per_country",
    product_table: str = "trade_by_hs_code",
) -> DataFrame:
    """The yearly run for one revision, stopping at the first failed step.

    Validate the revision, choose its release, refuse an unusable archive,
    land its members in their own folder, replace the revision's fact table,
    and publish both summaries computed from the stored flows and the
    release's own code lists. Both summaries are built in staging tables
    before either published table is replaced, so a failure leaves the
    published tables as they were.
    """
    revision = require_revision(revision)
    release, archive = chosen_archive(spark, archives, revision, as_of_year, policy)
    landed = land_archive(archives, lines, archive, landed_path(store, revision, release))
    return publish_release(spark, landed, store, revision, country_table, product_table)


def store_landed_flows(landed: DataFrame, store: str, revision: str) -> DataFrame:
    """One release's landed members to the revision's new version; returns the
    stored flows."""
    parsed = parse_flow_lines(landed.where(F.col("member").startswith("BACI")))
    version = write_version(parsed, revision_path(store, revision), rebalance=True)
    return read_stored_flows(landed.sparkSession, version)


def publish_release(
    spark: SparkSession,
    landed: DataFrame,
    store: str,
    revision: str,
    country_table: str = "trade_summary_per_country",
    product_table: str = "trade_by_hs_code",
) -> DataFrame:
    """From one release's landed members to both published tables.

    Stores the release's flows as the revision's new version, then builds both
    summaries from them and the release's own code lists. Both are written
    whole before either published table shows them, so a failure leaves the
    published tables as they were. Returns the run's own country summary,
    which later runs don't change.
    """
    flows = store_landed_flows(landed, store, revision)
    countries = lookup_records(
        landed.where(F.col("member").startswith("country_codes_")), ["country_code", "country_name"]
    )
    products = lookup_records(
        landed.where(F.col("member").startswith("product_codes_")), ["code", "description"]
    )
    staged = {
        country_table: summaries.trade_summary_per_country(flows, countries),
        product_table: summaries.trade_by_hs_code(flows, countries, products),
    }
    run = f"{store.rstrip('/')}/published/{uuid.uuid4().hex}"
    folders = {name: f"{run}/{name}" for name in staged}
    for name, df in staged.items():
        df.write.parquet(folders[name])
    switch_tables(spark, folders)
    return spark.read.parquet(folders[country_table])


def publish_dashboard_tables(
    archives: DataFrame,
    lines: DataFrame,
    store: str,
    place: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    revision: str | None = None,
    as_of_year: int = 2025,
    policy: str = "first",
    n: int = 10,
) -> DataFrame:
    """Take a landed release to the dashboard, and return what it then shows.

    The release is chosen, checked and stored as by `refresh_trade_tables`. The
    dashboard's views (deficit countries, and the n top exporters and importers of
    each product) are computed from the stored flows and published together, see
    `publish_views`; a failure leaves the old ones.
    """
    revision = require_revision(revision)
    release, archive = chosen_archive(lines.sparkSession, archives, revision, as_of_year, policy)
    landed = land_archive(archives, lines, archive, landed_path(store, revision, release))
    flows = store_landed_flows(landed, store, revision)
    deficits = country_trade_totals(flows).where(F.col("trade_deficit") < 0)
    nothing = F.lit(None)
    views = {
        "deficit": deficits.select(
            "year", nothing.cast("string").alias("product"), nothing.cast("int").alias("rank"), "country",
            F.col("trade_deficit").alias("value"),
        ),
        "exporters": rankings.top_exporters(flows, n).withColumnRenamed(EXPORTED, "value"),
        "importers": rankings.top_importers(flows, n).withColumnRenamed(IMPORTED, "value"),
    }
    return publish_views(views, place, format, options)


def preview_release(
    archives: DataFrame, lines: DataFrame, revision: str | None = None, as_of_year: int = 2025, policy: str = "latest"
) -> DataFrame:
    """The country summary that a release would give, from its own flows and
    country list. Nothing is stored or published. Fails as a refresh would."""
    spark = lines.sparkSession
    _, archive = chosen_archive(spark, archives, require_revision(revision), as_of_year, policy)
    require_complete(archives, archive)
    members = lines.where((F.col("archive") == archive) & top_level_csv())
    if members.isEmpty():
        raise RunError(f"archive {archive} holds no top-level CSV member")
    return summaries.trade_summary_per_country(archive_flows(lines, archive), archive_country_codes(lines, archive))


def switch_to_latest_release(
    archives: DataFrame,
    lines: DataFrame,
    store: str,
    revision: str | None = None,
    as_of_year: int = 2025,
    limit: float = 0.1,
) -> DataFrame:
    """Publish the latest release if each year's total stays within `limit` of that
    of the release in use (the first one); else leave all tables as they are.

    Returns (year, old_value, new_value, accepted), a row for each year with a flow
    of a finite value in either release. A year that had trade and lost it is
    refused, a new one is accepted. Both releases are checked and landed first.
    """
    spark, revision = lines.sparkSession, require_revision(revision)
    tagged, landed = [], {}
    for side, policy in (("old", "first"), ("new", "latest")):
        release, archive = chosen_archive(spark, archives, revision, as_of_year, policy)
        landed[side] = land_archive(archives, lines, archive, landed_path(store, revision, release))
        flows = parse_flow_lines(landed[side].where(F.col("member").startswith("BACI")))
        tagged.append(flows.select(F.lit(side).alias("side"), "year", "value"))
    kept = tagged[0].unionByName(tagged[1]).where(F.col("year").isNotNull() & is_finite(F.col("value")))
    old, new = (
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col("value"))), F.lit(0.0)).alias(f"{side}_value") for side in landed
    )
    close = F.abs(F.col("new_value") - F.col("old_value")) <= limit * F.abs("old_value")
    years = kept.groupBy("year").agg(old, new).withColumn("accepted", (F.col("old_value") == 0) | close)
    compared = years.collect()  # a row for each year
    if all(row["accepted"] for row in compared):
        publish_release(spark, landed["new"], store, revision)
    return spark.createDataFrame(compared, years.schema)


def _release_of(archive: str) -> str:
    """The release tag in an archive's name (`..._V<release>.zip`)."""
    tag = re.search(r"_V([0-9A-Za-z]+)\.zip$", archive)
    return tag.group(1) if tag else "unknown"


def refresh_from_zip_folder(
    spark: SparkSession,
    folder: str,
    store: str,
    revision: str | None = None,
    country_table: str = "trade_summary_per_country",
    product_table: str = "trade_by_hs_code",
) -> DataFrame:
    """The yearly run from a storage folder holding one release archive (ZIP).

    The folder must hold exactly one readable archive with top-level CSV
    members. They land in a new folder of their own release, so files of another
    release can never be read with them.
    """
    revision = require_revision(revision)
    release = _release_of(find_archive(folder))
    landed = land_zip(spark, folder, new_version(landed_path(store, revision, release)))
    return publish_release(spark, landed, store, revision, country_table, product_table)


def refresh_from_downloads(
    spark: SparkSession,
    files: DataFrame,
    folder: str,
    store: str,
    country_table: str = "trade_summary_per_country",
    product_table: str = "trade_by_hs_code",
) -> DataFrame:
    """The yearly run from a table of downloaded files (path, content).

    `folder` is named after its revision and must hold exactly one archive, by the
    rules of `refresh_from_zip_folder`; files in its subfolders don't count.
    """
    revision = require_revision(folder.rstrip("/").rpartition("/")[2])
    archive = downloads.find_archive(files, folder)
    dest = new_version(landed_path(store, revision, _release_of(archive)))
    landed = downloads.unpack_archive(files, archive, dest)
    return publish_release(spark, landed, store, revision, country_table, product_table)


def ingest_all_revisions(
    spark: SparkSession,
    archives: DataFrame,
    lines: DataFrame,
    store: str,
    as_of_year: int = 2025,
    policy: str = "first",
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Load the chosen release of every allowed revision into the store.

    A revision without a chosen release, or whose chosen archive is
    truncated, is skipped and reported; the others still load. The chosen
    archives' lines are deduplicated and parsed in one pass and checkpointed;
    each revision's folder is then replaced from the checkpoint, the
    revisions' writes running as concurrent jobs. Returns the
    loaded flows tagged by revision and the list of (revision, reason)
    skipped.
    """
    from tradelens.session import checkpoint_root
    from tradelens.sources.landing import flows_of_lines

    chosen = (
        select_release(spark, archives, as_of_year)
        .where(F.col("policy") == policy)
        .join(archives.select("path", "status"), "path", "left")
        .collect()
    )
    skipped: list[tuple[str, str]] = []
    usable: dict[str, str] = {}
    for row in sorted(chosen, key=lambda r: r["revision"]):
        if row["path"] is None:
            skipped.append((row["revision"], "no release"))
        elif row["status"] == "truncated":
            skipped.append((row["revision"], "truncated archive"))
        else:
            usable[row["path"]] = row["revision"]
    for revision, reason in skipped:
        log.warning("skipped %s: %s", revision, reason)
    if not usable:
        raise RunError("no revision has a usable release")

    checkpoint_root(spark)
    selected = lines.where(F.col("archive").isin(list(usable)) & top_level_csv(prefix="BACI"))
    parsed = flows_of_lines(selected, keep=("archive",)).checkpoint(eager=True)

    def write_revision(archive: str, revision: str) -> DataFrame:
        path = revision_path(store, revision)
        version = write_version(parsed.where(F.col("archive") == archive).select(*FLOW_COLUMNS), path, rebalance=True)
        return read_stored_flows(spark, version).select(F.lit(revision).alias("revision"), *FLOW_COLUMNS)

    # The revisions' writes are independent jobs; they run side by side.
    with ThreadPoolExecutor(max_workers=len(usable)) as pool:
        loaded = list(pool.map(lambda item: write_revision(*item), usable.items()))
    result = loaded[0]
    for df in loaded[1:]:
        result = result.unionByName(df)
    return result, skipped


def new_release_flows(lines: DataFrame, archive: str, years: list[int] | None) -> DataFrame:
    """Flows of a new release, optionally limited to some years."""
    flows = archive_flows(lines, archive)
    return flows if years is None else flows.where(F.col("year").isin(list(years)))


def replace_year_partitions(spark: SparkSession, new_flows: DataFrame, store_path: str) -> DataFrame:
    """Replace only the year partitions present in `new_flows`.

    Stored rows of other years, including a NULL year, stay as they are.
    Returns the revision's table afterwards.
    """
    replace_years(new_flows, store_path, rebalance=True)
    return read_stored_flows(spark, store_path)


def _key_match(left: DataFrame, right: DataFrame):
    cond = None
    for k in FLOW_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_release_flows(spark: SparkSession, new_flows: DataFrame, store_path: str) -> DataFrame:
    """Merge new flows into the stored table by flow key (NULL equals NULL).

    Every stored row whose key occurs in the new data is replaced by all new
    rows of that key; other stored rows stay. Only the year partitions the new
    data touches are rewritten. The merged partitions are checkpointed before
    the write, since they are read from the folder being replaced. A rerun
    with the same new data leaves the table unchanged.
    """
    from tradelens.session import checkpoint_root

    checkpoint_root(spark)
    new_flows = new_flows.select(*FLOW_COLUMNS).checkpoint(eager=True)
    # As values, the years reach the scan, which then opens only their folders.
    years = [row["year"] for row in new_flows.select("year").distinct().collect()]
    touched = F.col("year").isin([year for year in years if year is not None])
    if None in years:
        touched = touched | F.col("year").isNull()
    stored_touched = read_stored_flows(spark, store_path).where(touched)
    new_keys = new_flows.select(*FLOW_KEY).distinct()
    kept = stored_touched.join(new_keys, _key_match(stored_touched, new_keys), "left_anti")
    merged = kept.unionByName(new_flows).checkpoint(eager=True)
    replace_years(merged, store_path, rebalance=True)
    return read_stored_flows(spark, store_path)


def refresh_country_summary(
    spark: SparkSession,
    published: DataFrame,
    new_flows: DataFrame,
    store_path: str,
    countries: DataFrame,
    table: str | None = None,
) -> DataFrame:
    """Bring a published country summary up to date after new flows replace
    some years: those years are recomputed from the refreshed fact table,
    the other years' published rows are kept unchanged.

    With `table`, the refreshed summary replaces that published table.
    """
    from tradelens.session import checkpoint_root

    checkpoint_root(spark)
    new_flows = new_flows.checkpoint(eager=True)
    # Published rows show a NULL year as 0.
    shown_year = F.coalesce(F.col("year"), F.lit(0))
    years = [r["year"] for r in new_flows.select(shown_year.alias("year")).distinct().collect()]
    refreshed = replace_year_partitions(spark, new_flows, store_path)
    recomputed = summaries.trade_summary_per_country(refreshed.where(shown_year.isin(years)), countries)
    untouched = published.where(~F.col("year").isin(years))
    result = untouched.unionByName(recomputed)
    if table is None:
        return result
    return publish_and_read(spark, result, table)


def strict_ingest(lines: DataFrame, archive: str, store_path: str, quarantine_path: str) -> DataFrame:
    """Load only the flow lines that pass every check, as the revision's new
    version, and set the others aside with the first check they fail, as a new
    version of a quarantine table. Returns the lines set aside.

    The lines are checked once: the checked lines are checkpointed to the
    cluster's checkpoint folder and both tables are written from there.
    """
    from tradelens.session import checkpoint_root

    spark = lines.sparkSession
    checkpoint_root(spark)
    selected = lines.where((F.col("archive") == archive) & top_level_csv(prefix="BACI"))
    checked = line_checks(selected).checkpoint(eager=True)
    folder = new_version(quarantine_path)
    rejected = checked.where(F.col("reason").isNotNull())
    rejected.select("archive", "member", "line_no", "line", "reason").write.parquet(folder)
    write_version(checked.where(F.col("reason").isNull()).select(*FLOW_COLUMNS), store_path, rebalance=True)
    return spark.read.parquet(folder)
