"""Select candidate rows for a join or window with a Bloom filter, so the rest avoid a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, get, lit

from tillwise.functions.sql import columns, with_columns_evaluated_once
from tillwise.session import materialize

# The filter uses 16 bits per lookup hash, capped at 16 MB.
_HASHES_PER_WORD = 4
MAX_WORDS = 2**21
# Each hash maps to four bits within a single 64-bit word.
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12, 18)
)


def split_by_bloom_filter(
    df: DataFrame, key_hash: str, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash may be in ``lookup_df`` and rows whose hash is not.

    ``key_hash`` is a SQL expression for a 64-bit hash, and ``lookup_df`` has a single column of such
    hashes; nulls never match. The Bloom filter's false positive rate is about 0.5%, so the first
    result still needs exact matching. The rate rises beyond eight million hashes.
    """
    hashes_df = materialize(lookup_df.toDF("_hash").dropna())
    word_count = min(hashes_df.count() // _HASHES_PER_WORD + 1, MAX_WORDS)
    word_index_sql = f"int(pmod(shiftright(_hash, 24), {word_count}))"
    bloom_filter_df = materialize(
        hashes_df.select(*columns(place=word_index_sql, bits=_BLOOM_MASK))
        .union(df.sparkSession.range(word_count).selectExpr("int(id)", "0L"))
        .groupBy("place")
        .agg(*columns(bits="bit_or(bits)"))
        .select(*columns(words="sort_array(collect_list(struct(place, bits))).bits"))
    )
    word = get(bloom_filter_df.scalar(), expr(word_index_sql))
    mask = expr(_BLOOM_MASK)
    might_contain = coalesce(word.bitwiseAND(mask) == mask, lit(False))
    hashed_df = with_columns_evaluated_once(df, _hash=key_hash)
    return hashed_df.filter(might_contain).drop("_hash"), hashed_df.filter(
        ~might_contain
    ).drop("_hash")
