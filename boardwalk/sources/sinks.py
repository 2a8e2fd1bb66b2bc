"""Staged outputs: JSON, CSV and Parquet writes and their typed read-backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are staged with microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CANONICAL_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("platform_job_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("published_date", T.TimestampType()),
        T.StructField("compensation", T.IntegerType()),
        T.StructField("compensation_text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

RAW_POSTING_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("posting", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("company_code", T.StringType()),
    ]
)

KEYWORDS_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField(
            "keywords",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("keyword", T.StringType()),
                        T.StructField("score", T.DoubleType()),
                        T.StructField("sentence", T.IntegerType()),
                    ]
                )
            ),
        ),
        T.StructField("run_id", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [T.StructField("Company", T.StringType()), T.StructField("URL", T.StringType()), T.StructField("Platform", T.StringType())]
)


def write_raw_postings(postings: DataFrame, path: str) -> None:
    """JSON lines partitioned by platform and company; companies without rows write nothing.

    Folder names cannot tell an empty code from a missing one, so both columns
    are also kept in the rows. Small companies share a task, and a large one is
    written by as many tasks as its postings need.
    """
    columns = ["payload_id", "position", "posting", "platform", "company_code"]
    folders = postings.select(*columns, F.col("platform").alias("in_platform"), F.col("company_code").alias("in_company"))
    folders.hint("rebalance", "in_platform", "in_company").write.mode("append").partitionBy("in_platform", "in_company").json(path)


def read_raw_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_POSTING_SCHEMA).json(path)


def stage_postings(postings: DataFrame, path: str, run_id: str) -> None:
    """Stage canonical postings as JSON by platform and run, replacing only this run's partitions."""
    (
        postings.withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy("platform", "run_id")
        .json(path)
    )


def read_staged_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CANONICAL_STAGE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(path)



def stage_keywords(keywords: DataFrame, path: str, run_id: str) -> None:
    """Stage each job's keywords as JSON under its run id."""
    (
        keywords.withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .json(path)
    )


def read_staged_keywords(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KEYWORDS_STAGE_SCHEMA).json(path)


def append_descriptions(new_descriptions: DataFrame, store_path: str) -> None:
    """Append (platform, company_id, platform_job_id, description) rows, partitioned by platform."""
    new_descriptions.select("company_id", "platform_job_id", "description", "platform").write.mode(
        "append"
    ).partitionBy("platform").parquet(store_path)


def read_description_store(spark: SparkSession, store_path: str, base: DataFrame | None = None) -> DataFrame:
    """The description store: optional base rows plus appended files; unreadable files are skipped."""
    appended = (
        spark.read.option("ignoreCorruptFiles", "true")
        .schema("company_id bigint, platform_job_id string, description string, platform string")
        .parquet(store_path)
        .select("platform", "company_id", "platform_job_id", "description")
    )
    return appended if base is None else base.select(*appended.columns).unionByName(appended)


def write_company_catalog(companies: DataFrame, path: str) -> None:
    """Companies as a catalogue CSV with header Company,URL,Platform.

    White space is kept and values holding commas, quotes or line breaks
    are quoted (quotes doubled), so they survive byte for byte. A null is
    an empty unquoted field and an empty string is ``""``, so the two stay
    apart when read back.
    """
    catalog = companies.select(
        F.col("name").alias("Company"),
        F.concat(F.lit("https://"), F.lower("platform"), F.lit(".jobs.example/"), F.col("name")).alias("URL"),
        F.col("platform").alias("Platform"),
    )
    (
        catalog.write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


# Read-side null marker: the parser reports an unquoted empty field as this
# value, which Spark then turns into null, while a quoted "" stays ''.
_UNQUOTED_EMPTY = "\u0000"


def read_company_catalog(spark: SparkSession, path: str, platform: str | None = None) -> DataFrame:
    df = (
        spark.read.schema(CATALOG_SCHEMA)
        .option("header", "true")
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return df if platform is None else df.where(F.col("Platform") == platform)


def scan_company_catalog(spark: SparkSession, path: str, platform: str, limit: int | None = None) -> DataFrame:
    """Company slugs of one platform from a catalogue CSV; optionally the first ``limit`` by name."""
    df = read_company_catalog(spark, path, platform).select("Company")
    return df.orderBy("Company").limit(limit) if limit else df
