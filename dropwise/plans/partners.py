"""Partners with the company that each belongs to, from the latest loaded record of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.functions.conversions import convert
from dropwise.operators.rows import output_row
from dropwise.plans.landing import landing_load

ORDER = ("publish_time", "message_id", "object_path", "line_no")


def latest(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """For each key the columns of the row announced last. A partial aggregate, so one key may hold
    any number of rows."""
    kept = rows.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct(*ORDER)).alias("_row"))
    return kept.select(key, "_row.*")


def partner_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """partner_id, company_id, tier, company_name and location, once per partner.

    A company's number is its id as an integer, so ' 7' and '07' are company 7; companies without a
    number are left out. Partners whose company never loaded keep NULL for its columns.
    """
    frames = landing_load(spark, tables_dir, keys=("PARTNER_FEED", "COMPANY_FEED"))
    partner, company = frames.config.source("PARTNER_FEED"), frames.config.source("COMPANY_FEED")

    def rows(source):
        return frames.accepted().filter(F.col("source_key") == source.key).select(*ORDER, *output_row(source))

    partners = latest(rows(partner), "partner_id", "company_id", "tier")
    numbered = rows(company).withColumn("company_id", convert(F.col("id"), T.LongType())).filter(F.col("company_id").isNotNull())
    companies = latest(numbered, "company_id", F.col("name").alias("company_name"), "location")
    return partners.join(companies, "company_id", "left").select("partner_id", "company_id", "tier", "company_name", "location")
