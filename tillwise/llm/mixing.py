"""Mix sources to target weights by balanced sampling of whole documents.

If a source's target is 1.3 times its size, every document is included once, and a second time with
probability 0.3. The cube method samples the extra copies so that the source's token and document
counts both match their expected values, up to the rounding of two documents.

Sources are hash-partitioned into blocks so that a large source does not overload a single task.
Each block decides most of its documents and passes the rest to the next round, until a source's
remainder fits in one block for the landing phase. Only ids and sizes are shuffled during sampling,
and the sample is deterministic for a given input and seed.

A null source is treated as a regular source and sorts last. Null and empty texts have size 0, and a
source of size 0 contributes nothing. Duplicate rows and rows with a null id count as separate
documents. Texts are never truncated, so a document larger than the rest of its source can make the
source miss its target. Ties in size are broken by hash. Other columns are ignored or passed
through, and empty input produces an empty mix.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillwise.llm import cube
from tillwise.llm.columns import row_key, unique_column_name, extract_words
from tillwise.llm.hot_keys import HotKeys
from tillwise.session import create_local_dataframe, materialize

MAX_SOURCES = 100_000
DOCS_PER_BLOCK = 8192
# A block passes at most 1 / _SHRINK_FACTOR of its nominal size on to the next round.
_SHRINK_FACTOR = 16


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned cyclically to the sources in code point order. The mix is ``total`` times the
    size of the corpus, with each source capped at ``max_epochs`` times its own size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Allocate target sizes by weight, redistributing any excess over a source's cap."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        if isinstance(self.weights, Mapping):
            weights = {
                source: Fraction(self.weights.get(source, 0)) for source in sources
            }
        else:
            weights = dict(zip(sources, map(Fraction, cycle(self.weights))))
        if min(self.total, self.max_epochs, *weights.values()) < 0:
            raise ValueError("Weights, total and max_epochs cannot be negative")

        targets = dict.fromkeys(sources, Fraction(0))
        budget = Fraction(self.total) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        for source in sorted(
            filter(weights.get, sources), key=lambda s: sizes[s] / weights[s]
        ):
            share = budget * weights[source] / remaining_weight
            targets[source] = min(share, Fraction(self.max_epochs) * sizes[source])
            budget -= targets[source]
            remaining_weight -= weights[source]
        return targets


def plan_mix(
    docs: DataFrame,
    recipe: MixRecipe,
    size: Column | None = None,
    block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return each row's number of ``copies`` in the mix and their total size, ``taken``.

    The other columns are ``doc_id``, ``size``, ``source``, ``source_size`` and the source's
    ``target``. ``size`` defaults to the word count of ``text``; pass a column to balance on actual
    token counts.
    """
    return _sample_copy_counts(docs, recipe, size, block).select(
        col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def mix_documents(
    docs: DataFrame,
    recipe: MixRecipe,
    size: Column | None = None,
    block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Build the mix by repeating each row, unchanged, as many times as ``plan_mix`` specifies."""
    key_col, totals_col, index_col = (
        unique_column_name(docs, name) for name in ("key", "drawn", "turn")
    )
    totals = struct(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    by_key = _sample_copy_counts(docs, recipe, size, block).groupBy(
        col("key").alias(key_col)
    )
    totals_df = materialize(by_key.agg(totals.alias(totals_col)))
    total_copies = col(totals_col)["copies"]
    num_rows = col(totals_col)["rows"]
    # Rows with the same key are duplicates, so distribute the key's copies evenly among them.
    row_copies = floor((total_copies + col(index_col)) / num_rows).cast("int")
    return (
        HotKeys.of_counts(totals_df.withColumn("count", num_rows), key_col)
        .join_in_turns(docs.withColumn(key_col, _document_key()), totals_df, index_col)
        .withColumn(index_col, explode(array_repeat(lit(0), row_copies)))
        .drop(key_col, totals_col, index_col)
    )


def _document_key() -> Column:
    return row_key(col("doc_id"), col("source"), col("source").isNull(), col("text"))


def _sample_copy_counts(
    docs: DataFrame, recipe: MixRecipe, size: Column | None, block: int
) -> DataFrame:
    if block < 2 * _SHRINK_FACTOR:
        raise ValueError(f"A block must hold at least {2 * _SHRINK_FACTOR} documents")
    size = (
        F.size(extract_words(col("text"))) if size is None else greatest(size, lit(0))
    )
    doc_sizes = materialize(
        docs.select(
            _document_key().alias("key"),
            col("source").cast("string").alias("own_source"),
            size.cast("long").alias("size"),
        )
    )
    source_stats, max_doc_count = _build_source_stats(doc_sizes, recipe)
    undecided_df = doc_sizes.join(
        source_stats, col("own_source").eqNullSafe(col("source"))
    ).select(
        "key",
        "size",
        "source_no",
        xxhash64("key", lit(recipe.seed)).alias("lot"),
        ceil(col("documents") / block).alias("blocks"),
        (col("epochs") % 1).alias("chance"),
    )
    decided_dfs = []
    num_blocks = math.ceil(max_doc_count / block)
    while num_blocks > 1:
        updated_df = materialize(_run_flight_phase(undecided_df, block))
        is_decided = col("chance").isin(0.0, 1.0)
        decided_dfs.append(updated_df.filter(is_decided))
        next_num_blocks = ceil(col("blocks") / _SHRINK_FACTOR)
        undecided_df = updated_df.filter(~is_decided).withColumn(
            "blocks", next_num_blocks
        )
        num_blocks = math.ceil(num_blocks / _SHRINK_FACTOR)
    sampled_df = reduce(
        DataFrame.unionByName, decided_dfs, _run_flight_phase(undecided_df, block)
    )
    copies = (floor("epochs") + col("chance")).cast("int")
    return sampled_df.join(source_stats, "source_no").withColumn("copies", copies)


def _build_source_stats(
    doc_sizes: DataFrame, recipe: MixRecipe
) -> tuple[DataFrame, int]:
    """Return per-source statistics with a broadcast hint, and the maximum documents per source."""
    totals = (
        doc_sizes.groupBy("own_source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"Over {MAX_SOURCES} sources: group them before giving them weights"
        )
    targets = recipe.targets({source: size for source, size, _ in totals})
    rows = [
        (
            source_no,
            source,
            size,
            count,
            float(targets[source]),
            float(targets[source] / max(size, 1)),
        )
        for source_no, (source, size, count) in enumerate(totals)
    ]
    schema = """source_no int, source string, source_size long, documents long, target double,
        epochs double"""
    source_stats = create_local_dataframe(doc_sizes.sparkSession, rows, schema)
    return broadcast(source_stats), max((count for *_, count in totals), default=0)


def _run_flight_phase(df: DataFrame, block: int) -> DataFrame:
    """Run the flight phase on every block, plus the landing phase for single-block sources."""
    max_undecided = block // _SHRINK_FACTOR

    def sample_block(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("lot", "ascending"), ("size", "ascending"), ("chance", "ascending")]
        )
        probs, sizes = (
            table[name].to_numpy().astype(float) for name in ("chance", "size")
        )
        num_blocks = table["blocks"][0].as_py()
        rng = np.random.default_rng([table["lot"][0].as_py() % 2**64, num_blocks])
        cube.run_flight_in_triples(probs, sizes, max_undecided, rng)
        if num_blocks == 1:
            cube.run_flight_largest_first(probs, sizes, rng)
            cube.run_landing_phase(probs, sizes)
        return table.drop_columns("chance").append_column("chance", pa.array(probs))

    bucketed_df = df.withColumn("block", pmod("lot", "blocks"))
    return (
        bucketed_df.groupBy("source_no", "block")
        .applyInArrow(sample_block, bucketed_df.schema)
        .drop("block")
    )
