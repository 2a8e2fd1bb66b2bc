"""Stored tables: declared schemas, loading, creation and health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPANIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

JOBS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("platform_job_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("published_date", T.TimestampType()),
        T.StructField("compensation", T.IntegerType()),
        T.StructField("compensation_text", T.StringType()),
        T.StructField("description_path", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

APPLICATIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("applied_date", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

DESCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("platform_job_id", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

LOCATION_VERDICTS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
    ]
)

STORED_SCHEMAS = {
    "companies": COMPANIES_SCHEMA,
    "jobs": JOBS_SCHEMA,
    "applications": APPLICATIONS_SCHEMA,
}

# The tables the pipelines require, in report order.
REQUIRED_TABLES = ("companies", "jobs", "applications")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order and types, missing columns NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def create_table_if_absent(spark: SparkSession, name: str, schema: T.StructType, location: str) -> bool:
    """Register ``name`` as a Parquet table at ``location`` unless it exists.

    Returns True when the table was created. An existing table is neither
    replaced nor emptied.
    """
    if spark.catalog.tableExists(name):
        return False
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({cols}) USING parquet LOCATION '{location}'")
    return True


def table_roundtrip(spark: SparkSession, tables: dict[str, DataFrame], location_root: str, prefix: str) -> DataFrame:
    """Create each stored table if absent, load the given rows, read them back.

    ``tables`` maps a stored-table name to its rows. Tables are registered as
    ``<prefix>_<name>`` at ``<location_root>/<name>``. Loading appends only
    into a table that was empty, so running twice gives the same result.
    Returns one row per table: name, rows read back and declared columns.
    """
    rows = []
    for name in REQUIRED_TABLES:
        schema = STORED_SCHEMAS[name]
        qualified = f"{prefix}_{name}"
        create_table_if_absent(spark, qualified, schema, f"{location_root.rstrip('/')}/{name}")
        stored = spark.table(qualified)
        if stored.limit(1).count() == 0 and name in tables:
            conform(tables[name], schema).write.insertInto(qualified)
        spark.catalog.refreshTable(qualified)
        back = spark.table(qualified)
        rows.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(",".join(back.columns)).alias("columns"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def table_status(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Row count and 'OK' / 'Empty' / 'Missing' per required table.

    ``tables`` maps names to DataFrames, or to None for a table that does not
    exist; a missing table is reported, not an error.
    """
    parts = []
    for name in REQUIRED_TABLES:
        df = tables.get(name)
        if df is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(None).cast("bigint").alias("row_count"),
                    F.lit("Missing").alias("status"),
                )
            )
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"),
                    F.col("row_count").cast("bigint"),
                    F.when(F.col("row_count") > 0, "OK").otherwise("Empty").alias("status"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
