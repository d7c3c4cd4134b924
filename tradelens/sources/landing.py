"""The landing area: text lines of release-archive members as they landed.

A landed line is (archive, member, line_no, line, landed_at). Lines can land
late and more than once; a line is identified by (archive, member, line_no)
and its text is that of its earliest-landed copy. Everything here is a
DataFrame transformation, so parsing runs on the executors in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import FLOW_COLUMNS, VALUE_SCALE
from tradelens.functions.codes import product_label
from tradelens.functions.csv import (
    csv_fields,
    field,
    is_decimal,
    parse_double,
    parse_int,
    strip_byte_order_mark,
    unquote,
)

LINE_KEY = ["archive", "member", "line_no"]


def dedupe_landed_lines(lines: DataFrame) -> DataFrame:
    """One row per (archive, member, line_no): the earliest-landed copy's text
    (ties to the text that sorts first) and landed_at, and the copy count.

    Copies collapse in the partial aggregation before the shuffle, so a line
    landed many times costs one row per task, not one row per copy.
    """
    earliest = F.min(F.struct("landed_at", "line"))
    return lines.groupBy(*LINE_KEY).agg(
        earliest["line"].alias("line"), F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies")
    )


def top_level_csv(member_col: str = "member", prefix: str = ""):
    """Predicate: a member at the archive's top level whose name starts with
    `prefix` and ends in `.csv` (case-sensitive)."""
    member = F.col(member_col)
    predicate = ~member.contains("/") & member.endswith(".csv")
    if prefix:
        predicate = predicate & member.startswith(prefix)
    return predicate


def member_lines(lines: DataFrame, archive: str, prefix: str = "") -> DataFrame:
    """Distinct lines of the archive's top-level CSV members starting with
    `prefix`: (archive, member, line_no, line, landed_at, copies)."""
    selected = lines.where((F.col("archive") == archive) & top_level_csv(prefix=prefix))
    return dedupe_landed_lines(selected)


def flow_records(lines: DataFrame) -> DataFrame:
    """Data lines of flow members: line 1 (the header) and empty lines dropped."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def _typed_flow(fields: Column) -> list[Column]:
    """The six typed flow columns from a line's raw fields, by position."""
    return [
        parse_int(field(fields, 2)).alias("exporter"),
        parse_int(field(fields, 3)).alias("importer"),
        field(fields, 4).alias("product"),
        (parse_double(field(fields, 5)) * F.lit(VALUE_SCALE)).alias("value"),
        parse_double(field(fields, 6)).alias("quantity"),
        parse_int(field(fields, 1)).alias("year"),
    ]


def _rejection(fields: Column) -> Column:
    """The first check a strict load fails, NULL when the line passes.

    Checks in order: exactly six fields; year, exporter and importer are an
    optional sign plus digits within 32-bit range; product is not empty;
    value is a decimal number; quantity is a decimal number, empty or `NA`.
    """

    def raw(position: int) -> Column:
        return field(fields, position)

    quantity = raw(6)
    return (
        F.when(F.size(fields) != 6, F.lit("fields"))
        .when(parse_int(raw(1)).isNull(), F.lit("year"))
        .when(parse_int(raw(2)).isNull(), F.lit("exporter"))
        .when(parse_int(raw(3)).isNull(), F.lit("importer"))
        .when(F.coalesce(raw(4), F.lit("")) == "", F.lit("product"))
        .when(~is_decimal(raw(5)), F.lit("value"))
        .when(
            ~(is_decimal(quantity) | quantity.isNull() | (quantity == "NA")),
            F.lit("quantity"),
        )
    )


def parse_flow_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flows from flow-member lines that are already distinct.

    Fields 1-3 are year, exporter and importer (INT when an optional sign
    plus digits in range), field 4 the product text, fields 5-6 value and
    quantity (DOUBLE when a decimal number). Later fields are ignored and
    missing ones are NULL. Value is scaled from thousands to dollars.
    """
    with_fields = flow_records(lines).withColumn("_fields", csv_fields(F.col("line")))
    return with_fields.select(*keep, *_typed_flow(F.col("_fields")))


def _first_copies(lines: DataFrame, parsed: list[Column]) -> DataFrame:
    """Each data line (line 2 on, not empty) once, as its earliest-landed
    copy, with `parsed` (expressions over `_fields`) computed from it.

    The copies are reduced first; the parse then runs inside a one-row
    generator. Later filters on parsed columns cannot be pushed below a
    generator, so the line is split once however the result is filtered.
    """
    first = dedupe_landed_lines(lines.where(F.col("line_no") != 1))
    records = first.where(F.col("line") != "").withColumn("_fields", csv_fields(F.col("line")))
    return records.select(*LINE_KEY, "line", F.inline(F.array(F.struct(*parsed))))


def archive_flows(lines: DataFrame, archive: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flows of one archive's top-level `BACI*.csv` members, each distinct
    line once (the earliest-landed copy); header and empty lines skipped."""
    selected = lines.where((F.col("archive") == archive) & top_level_csv(prefix="BACI"))
    return flows_of_lines(selected, keep)


def flows_of_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flows of already selected flow-member lines, one per distinct line."""
    first = _first_copies(lines, _typed_flow(F.col("_fields")))
    return first.select(*keep, *FLOW_COLUMNS)


def line_checks(lines: DataFrame) -> DataFrame:
    """Distinct data lines of flow members with `reason`, the first check a
    strict load fails (NULL when it passes), and the typed flow columns."""
    parsed = [_rejection(F.col("_fields")).alias("reason"), *_typed_flow(F.col("_fields"))]
    return _first_copies(lines, parsed)


def flow_line_rejections(lines: DataFrame) -> DataFrame:
    """Data lines a strict load must reject, with the first check each fails."""
    return line_checks(lines).where(F.col("reason").isNotNull())


def lookup_records(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Records of code-list members, with the named header columns as fields.

    Line 1 of each member names the columns (a byte-order mark is ignored);
    each later non-empty line is a record whose fields are RFC 4180 quoted.
    The header reaches the member's records through a window over the
    member, so the lines are read once; code lists are bounded by the
    nomenclature, which bounds each window.
    """
    header = F.when(
        F.col("line_no") == 1,
        F.transform(csv_fields(strip_byte_order_mark(F.col("line"))), lambda h: unquote(h)),
    )
    member = Window.partitionBy("archive", "member")
    with_header = lines.withColumn("_header", F.max(header).over(member))
    records = with_header.where((F.col("line_no") != 1) & (F.col("line") != ""))
    fields = csv_fields(F.col("line"))
    positions = {name: F.array_position(F.col("_header"), name).cast("int") for name in columns}
    return records.select(
        *[
            F.when(F.coalesce(positions[name], F.lit(0)) > 0, field(fields, positions[name])).alias(name)
            for name in columns
        ]
    )


def archive_country_codes(lines: DataFrame, archive: str) -> DataFrame:
    """(country_code, country_name) from the archive's country list."""
    members = member_lines(lines, archive, "country_codes_")
    return lookup_records(members, ["country_code", "country_name"])


def archive_product_codes(lines: DataFrame, archive: str) -> DataFrame:
    """(code, description, HS_code) from the archive's product list."""
    members = member_lines(lines, archive, "product_codes_")
    records = lookup_records(members, ["code", "description"])
    return records.withColumn("HS_code", product_label(F.col("code"), F.col("description")))
