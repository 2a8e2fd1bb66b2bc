"""Access to raw JSON postings held as Spark VARIANT values.

A posting is parsed once into a VARIANT. ``try_variant_get`` then tells an
absent key (SQL NULL) from an explicit JSON null (a variant null), which
``from_json`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def get(v: Column, path: str, type_: str = "string") -> Column:
    """Value at ``path`` cast to ``type_``; NULL when absent, null or not castable."""
    return F.try_variant_get(v, path, type_)


def node(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def present(v: Column, path: str) -> Column:
    """True when the key exists, even if its value is JSON null."""
    return node(v, path).isNotNull()


def kind(v: Column) -> Column:
    """Type name of a variant ('OBJECT<…>', 'STRING', 'BIGINT', 'VOID', …)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def text_or_default(v: Column, path: str, default: str) -> Column:
    """Text at ``path``; ``default`` when the key is absent, NULL when it is JSON null."""
    return F.when(present(v, path), get(v, path)).otherwise(F.lit(default))
