"""Set-based table maintenance: lookups, appends, patches, deletes, constraint checks.

Stored tables are immutable Parquet snapshots; each operation computes the
next state by joins, and the caller writes it to a new snapshot folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..functions.ids import assign_new_ids
from ..sources.tables import APPLICATIONS_SCHEMA, conform


def lookup_by_ids(table: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows whose key is in ``ids`` (a one-column DataFrame); repeats in the list give one row."""
    keys = ids.select(F.col(ids.columns[0]).alias(id_col)).where(F.col(id_col).isNotNull())
    return table.join(keys, id_col, "left_semi")


def lookup_by_filter(table: DataFrame, criteria: dict, first: bool = False, order_col: str = "id") -> DataFrame:
    """Rows matching an AND of null-safe equalities; optionally only the one with the smallest key."""
    cond = F.lit(True)
    for column, value in criteria.items():
        cond = cond & F.col(column).eqNullSafe(F.lit(value))
    out = table.where(cond)
    return out.orderBy(order_col).limit(1) if first else out


def append_rows(table: DataFrame, new_rows: DataFrame, defaults: dict, order_cols, schema=APPLICATIONS_SCHEMA) -> DataFrame:
    """New rows with fresh ids and column defaults filled in (the rows to append)."""
    filled = new_rows
    for column, value in defaults.items():
        current = F.col(column) if column in new_rows.columns else F.lit(None)
        filled = filled.withColumn(column, F.coalesce(current, F.lit(value)))
    return conform(assign_new_ids(conform(filled, schema).drop("id"), table, order_cols), schema)


def merge_patches(patches: DataFrame, columns) -> DataFrame:
    """Combine several patches of one id: the union of their column sets.

    ``patches`` has ``id``, ``set_columns`` (array of names) and one value
    column per patchable column.
    """
    aggs = [F.array_distinct(F.flatten(F.collect_list("set_columns"))).alias("set_columns")]
    for c in columns:
        aggs.append(F.first(F.when(F.array_contains("set_columns", c), F.col(c)), ignorenulls=True).alias(c))
    return patches.groupBy("id").agg(*aggs)


def update_rows(table: DataFrame, patches: DataFrame, columns) -> tuple[DataFrame, Observation]:
    """The patched table, and ``rows_matched``, which is known once the table has been written.

    Unknown ids are skipped.
    """
    merged = merge_patches(patches, columns)
    renamed = merged.select("id", "set_columns", *[F.col(c).alias(f"_new_{c}") for c in columns])
    out = table.join(renamed, "id", "left")
    for c in columns:
        out = out.withColumn(
            c, F.when(F.coalesce(F.array_contains("set_columns", c), F.lit(False)), F.col(f"_new_{c}")).otherwise(F.col(c))
        )
    counts = Observation()
    out = out.observe(counts, F.count("set_columns").alias("rows_matched"))
    return out.select(*table.columns), counts


def delete_rows(table: DataFrame, ids: DataFrame, id_col: str = "id") -> tuple[DataFrame, Observation]:
    """The table without the rows whose key is in ``ids``, and ``rows_deleted``, known once it has been written.

    Rows of other tables that point at deleted ones stay.
    """
    keys = ids.select(F.col(ids.columns[0]).alias(id_col)).distinct().withColumn("_deleted", F.lit(True))
    counts = Observation()
    marked = table.join(keys, id_col, "left").observe(counts, F.count("_deleted").alias("rows_deleted"))
    return marked.where(F.col("_deleted").isNull()).select(*table.columns), counts


def later_duplicate_jobs(jobs: DataFrame) -> DataFrame:
    """Ids of jobs repeating a (company_id, platform_job_id) other than the earliest copy."""
    keyed = jobs.where(F.col("company_id").isNotNull() & F.col("platform_job_id").isNotNull())
    w = Window.partitionBy("company_id", "platform_job_id").orderBy(F.col("published_date").asc_nulls_last(), "id")
    return keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") > 1).select("id")


def _pk(table: DataFrame, name: str) -> DataFrame:
    dup = table.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("id")
    return table.where(F.col("id").isNull()).select("id").unionByName(dup).select(
        F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), F.lit("id").alias("column_name"), F.col("id").alias("row_id")
    )


def _simple(table: DataFrame, name: str, rule: str, column: str, bad) -> DataFrame:
    return table.where(bad).select(
        F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col("id").alias("row_id")
    )


def _not_null(table, name, column):
    return _simple(table, name, "not_null", column, F.col(column).isNull())


def _length(table, name, column, limit):
    return _simple(table, name, "length", column, F.char_length(column) > limit)


def _fk(table, name, column, parent: DataFrame) -> DataFrame:
    keys = parent.select(F.col("id").alias(column)).where(F.col(column).isNotNull()).distinct()
    return _simple(
        table.where(F.col(column).isNotNull()).join(keys, column, "left_anti"), name, "foreign_key", column, F.lit(True)
    )


# What each row of a stored table must keep to by itself: columns that may not be null, and the longest texts.
NOT_NULL = {"companies": ("name", "platform"), "jobs": ("title", "url"), "applications": ()}
LONGEST = {
    "companies": {"name": 255, "type": 100, "platform": 50},
    "jobs": {"title": 255, "employment_type": 50, "platform_job_id": 255, "location": 255, "description_path": 255},
    "applications": {"status": 50},
}
# Columns that no two rows may share as a whole, and columns that name a row of another table.
UNIQUE = {"companies": ("name", "platform")}
PARENTS = {"jobs": {"company_id": "companies"}, "applications": {"job_id": "jobs"}}


def _row_rules(table: DataFrame, name: str) -> list[DataFrame]:
    return [_not_null(table, name, c) for c in NOT_NULL[name]] + [_length(table, name, c, limit) for c, limit in LONGEST[name].items()]


def added_row_violations(name: str, added: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rules that ``added`` rows would break in table ``name``, columns as in ``constraint_violations``.

    Only the added rows are examined. They meet the stored ones by key alone, so the
    check grows with what is added, not with what the table says. ``tables`` holds the
    stored table and those that it refers to, with their own additions.
    """
    parts = [_pk(added, name), *_row_rules(added, name)]
    taken = tables[name].select("id").join(added.select("id"), "id", "left_semi")
    parts.append(_simple(taken, name, "primary_key", "id", F.lit(True)))
    if columns := UNIQUE.get(name):
        repeated = added.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*columns)
        stored = tables[name].select(*columns).join(added.select(*columns), [*columns], "left_semi")
        again = added.join(repeated.unionByName(stored).distinct(), [*columns], "left_semi")
        parts.append(_simple(again, name, "unique", ",".join(columns), F.lit(True)))
    parts += [_fk(added, name, column, tables[parent]) for column, parent in PARENTS.get(name, {}).items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def constraint_violations(companies: DataFrame, jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Key, not-null, length, uniqueness and foreign-key violations of the three stored tables."""
    pair = companies.where(F.col("name").isNotNull() & F.col("platform").isNotNull())
    dup_pairs = pair.groupBy("name", "platform").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    unique = pair.join(dup_pairs.select("name", "platform"), ["name", "platform"], "left_semi")
    parts = [
        _pk(companies, "companies"),
        *_row_rules(companies, "companies"),
        _simple(unique, "companies", "unique", "name,platform", F.lit(True)),
        _pk(jobs, "jobs"),
        *_row_rules(jobs, "jobs"),
        _fk(jobs, "jobs", "company_id", companies),
        _pk(applications, "applications"),
        *_row_rules(applications, "applications"),
        _fk(applications, "applications", "job_id", jobs),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


class ConstraintViolation(Exception):
    """Raised instead of writing tables that break their declared rules."""


def refuse(violations: DataFrame) -> None:
    """Stop a write if there are any violations."""
    bad = violations.limit(1).collect()
    if bad:
        raise ConstraintViolation(f"stored tables break a declared rule, e.g. {bad[0].asDict()}")


def company_jobs(companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each company with its job count and ascending job ids.

    ``collect_list`` aggregates partially before the shuffle, so a company
    holding many jobs is assembled from per-partition pieces.
    """
    ids = jobs.select(F.col("company_id"), F.col("id")).where(F.col("company_id").isNotNull())
    per = ids.groupBy("company_id").agg(F.count(F.lit(1)).alias("job_count"), F.array_sort(F.collect_list("id")).alias("job_ids"))
    return companies.select(F.col("id").alias("company_id"), "name", "platform").join(per, "company_id", "left").select(
        "company_id",
        "name",
        "platform",
        F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"),
        F.coalesce("job_ids", F.array().cast("array<bigint>")).alias("job_ids"),
    )


def application_jobs(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each application with the title, company and url of its job (null when missing)."""
    j = jobs.select(F.col("id").alias("job_id"), "title", "company_id", "url")
    return applications.join(j, "job_id", "left").select(
        F.col("id").alias("application_id"), "job_id", "status", "applied_date", "title", "company_id", "url"
    )
