"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the table directory.
All stages except the last preserve the input columns, including any extra ones.

Texts are never truncated, and empty input produces empty output. The first stage drops null and
empty texts, and the third drops duplicate rows. Nulls in other columns are preserved: a null
source is treated as a separate source during mixing. See the operator modules for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillwise.llm import byte_bpe, queries
from tillwise.llm.mixing import mix_documents
from tillwise.llm.quality_rules import filter_by_quality_rules
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.toxicity import drop_toxic
from tillwise.session import make_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules, including null, empty and very short texts."""
    return filter_by_quality_rules(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled rows keep their id."""
    return mix_documents(docs, queries.MIX_RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``; null text has no tokens."""
    token_ids = byte_bpe.encode(col("text"), byte_bpe.Vocabulary.load())
    encoded_df = docs.select("doc_id", "source", token_ids.alias("token_ids"))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet in shared scratch storage."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = queries.DOCUMENTS.load(spark, sf_dir, spread=True)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
