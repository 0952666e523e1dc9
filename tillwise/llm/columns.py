"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_SALT_BUCKETS = 1024


def empty_if_null(text: Column) -> Column:
    """Cast ``text`` to string, replacing null with an empty string."""
    return coalesce(text.cast("string"), lit(""))


def encode_utf8(text: Column) -> Column:
    """Encode ``text`` as UTF-8, returning empty bytes for null."""
    return empty_if_null(text).cast("binary")


def extract_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A named column does not guarantee this: the optimizer may inline its expression into a lambda,
    where it would be re-evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def assign_fold(row_id: Column, num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo ``num_folds``."""
    return crc32(row_id.cast("string").cast("binary")) % num_folds


def row_key(row_id: Column, *content_cols: Column) -> Column:
    """Build a non-null key that distinguishes rows with duplicate or null ids by content hash.

    Keys sort by id, with nulls last.
    """
    content_hash = xxhash64(*content_cols).alias("content")
    return struct(row_id.isNull().alias("anonymous"), row_id.alias("id"), content_hash)


def salt(*columns: Column) -> Column:
    """Hash ``columns`` into one of ``NUM_SALT_BUCKETS`` buckets to spread a hot key across tasks."""
    return pmod(F.hash(*columns), lit(NUM_SALT_BUCKETS))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
