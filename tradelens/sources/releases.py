"""Which revision and which release a run loads, and whether an archive is
complete enough to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.config import ALLOWED_REVISIONS, DEFAULT_REVISION, RELEASE_SUFFIXES
from tradelens.sources.landing import top_level_csv


class RunError(RuntimeError):
    """A run step refused its input; the run stops here."""


def require_revision(revision: str | None = None) -> str:
    """The revision a run uses: HS17 when none is named; anything outside
    the seven allowed revisions stops the run before data is read."""
    chosen = DEFAULT_REVISION if revision is None else revision
    if chosen not in ALLOWED_REVISIONS:
        raise RunError(f"revision {chosen!r} is not one of {', '.join(ALLOWED_REVISIONS)}")
    return chosen


def validate_revision(archives: DataFrame) -> DataFrame:
    """(path, revision, valid) for every landed archive; exact comparison."""
    return archives.select(
        "path", "revision", F.col("revision").isin(*ALLOWED_REVISIONS).alias("valid")
    )


def _suffix_rank() -> F.Column:
    """1-based position of the release tag's suffix in the search order."""
    suffix = F.substring(F.col("release"), 5, 100)
    rank = F.lit(None).cast("int")
    for position, value in reversed(list(enumerate(RELEASE_SUFFIXES, start=1))):
        rank = F.when(suffix == value, F.lit(position)).otherwise(rank)
    return rank


def release_candidates(archives: DataFrame, as_of_year: int) -> DataFrame:
    """Archives of allowed revisions whose tag is `<Y><suffix>` for Y = the
    given year or the year before, with the year's and the suffix's rank."""
    tag_year = F.when(
        F.col("release").rlike(r"^[0-9]{4}"), F.substring(F.col("release"), 1, 4).cast("int")
    )
    ranked = archives.where(F.col("revision").isin(*ALLOWED_REVISIONS)).select(
        "revision",
        "release",
        "path",
        "landed_at",
        (F.lit(as_of_year) - tag_year).alias("year_rank"),
        _suffix_rank().alias("suffix_rank"),
    )
    return ranked.where(F.col("year_rank").isin(0, 1) & F.col("suffix_rank").isNotNull())


def select_release(spark: SparkSession, archives: DataFrame, as_of_year: int) -> DataFrame:
    """The release to load per allowed revision under both policies.

    'first' is the first present candidate in search order (this year, then
    last year; suffixes in order). 'latest' is, within the first year that
    has a candidate, the last present suffix. Among archives with the chosen
    tag the latest landed, then the smallest path, is taken. Every allowed
    revision gets a row per policy; release and path are NULL without a
    candidate.
    """
    candidates = release_candidates(archives, as_of_year)
    landed = F.unix_micros(F.col("landed_at"))
    policies = F.array(
        F.struct(F.lit("first").alias("policy"), F.col("suffix_rank").alias("_order")),
        F.struct(F.lit("latest").alias("policy"), (-F.col("suffix_rank")).alias("_order")),
    )
    per_policy = candidates.select("*", F.inline(policies))
    best = per_policy.groupBy("revision", "policy").agg(
        F.min(
            F.struct(
                F.col("year_rank"), F.col("_order"), (-landed).alias("_recent"), F.col("path"),
                F.col("release"),
            )
        ).alias("_best")
    )
    revisions = spark.createDataFrame(
        [(r, p) for r in ALLOWED_REVISIONS for p in ("first", "latest")],
        T.StructType(
            [T.StructField("revision", T.StringType()), T.StructField("policy", T.StringType())]
        ),
    )
    joined = revisions.join(best, ["revision", "policy"], "left")
    return joined.select(
        "revision",
        "policy",
        F.col("_best.release").alias("release"),
        F.col("_best.path").alias("path"),
    )


def chosen_archive(
    spark: SparkSession, archives: DataFrame, revision: str, as_of_year: int, policy: str
) -> tuple[str, str]:
    """(release, path) chosen for one revision; fails when none qualifies."""
    rows = (
        select_release(spark, archives.where(F.col("revision") == revision), as_of_year)
        .where((F.col("revision") == revision) & (F.col("policy") == policy))
        .collect()
    )
    if not rows or rows[0]["release"] is None:
        raise RunError(f"no release of {revision} for {as_of_year} or {as_of_year - 1}")
    return rows[0]["release"], rows[0]["path"]


def usable_releases(archives: DataFrame, revision: str) -> list[tuple[str, str]]:
    """(tag, path) of the revision's complete releases with a well-formed tag, in
    the order of their tags. Of several archives with one tag the latest landed
    counts, then the one with the smallest path."""
    usable = archives.where(
        (F.col("revision") == revision)
        & (F.col("status") == "ok")
        & F.col("release").rlike(r"^[0-9]{4}")
        & _suffix_rank().isNotNull()
    )
    best = F.min_by("path", F.struct(-F.unix_micros("landed_at"), "path"))
    return [tuple(row) for row in usable.groupBy("release").agg(best).orderBy("release").collect()]


def archive_status(archives: DataFrame, archive: str) -> str:
    rows = archives.where(F.col("path") == archive).select("status").collect()
    if not rows:
        raise RunError(f"archive {archive} has not landed")
    return rows[0]["status"]


def archive_members(lines: DataFrame, archive: str) -> DataFrame:
    """(archive, member, lines, first_line) for the archive's top-level CSV
    members: distinct line numbers and the earliest-landed text of line 1."""
    selected = lines.where((F.col("archive") == archive) & top_level_csv())
    first = F.when(F.col("line_no") == 1, F.struct(F.col("landed_at"), F.col("line")))
    return selected.groupBy("archive", "member").agg(
        F.countDistinct("line_no").alias("lines"), F.min(first)["line"].alias("first_line")
    )


def require_complete(archives: DataFrame, archive: str) -> None:
    """Refuse an archive that has not landed or is truncated."""
    if archive_status(archives, archive) == "truncated":
        raise RunError(f"archive {archive} is truncated")
