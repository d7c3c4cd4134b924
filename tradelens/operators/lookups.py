"""Decoding codes into names and labels with the small lookup tables.

Spark chooses how to join them by their size: code lists are small and are
broadcast, larger ones are shuffled.

Lookups are not deduplicated: a code listed k times yields k result rows,
and a code missing from the lookup yields one row with a NULL name.
Aggregate before decoding, since names can be NULL or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import country_key, product_label


def country_names(countries: DataFrame) -> DataFrame:
    """(country_key INT, country_name) from (country_code, country_name)."""
    return countries.select(
        country_key(F.col("country_code")).alias("_country_key"), F.col("country_name")
    )


def product_labels(products: DataFrame) -> DataFrame:
    """(code, HS_code) with HS_code = '<code>: <description>'."""
    return products.select(
        F.col("code").alias("_product_code"),
        product_label(F.col("code"), F.col("description")).alias("HS_code"),
    )


def decode_countries(
    df: DataFrame,
    countries: DataFrame,
    code_col: str = "country",
    name_col: str = "country",
    keep_code: bool = False,
) -> DataFrame:
    """Left join of `df` with the country names on the integer code.

    The name is appended as the last column `name_col`; the code column is
    dropped unless `keep_code`.
    """
    names = country_names(countries)
    joined = df.join(names, df[code_col] == names["_country_key"], "left")
    kept = [df[c] for c in df.columns if keep_code or c != code_col]
    return joined.select(*kept, names["country_name"].alias(name_col))


def decode_products(
    df: DataFrame,
    products: DataFrame,
    code_col: str = "product",
    keep_code: bool = False,
) -> DataFrame:
    """Left join of `df` with product labels on the exact product text."""
    labels = product_labels(products)
    joined = df.join(labels, df[code_col] == labels["_product_code"], "left")
    kept = [df[c] for c in df.columns if keep_code or c != code_col]
    return joined.select(*kept, labels["HS_code"])
