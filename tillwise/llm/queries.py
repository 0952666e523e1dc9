"""Queries that run each corpus operator on its full table with production settings.

Every query takes a Spark session and a directory containing the tables as ``NAME.parquet``. Two
queries have reference SQL in the DuckDB dialect, which only the tests run to compare results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length, sha2

from tillwise.llm import byte_bpe
from tillwise.llm.columns import assign_fold
from tillwise.llm.language_id import fit_language_model
from tillwise.llm.mixing import MixRecipe, plan_mix
from tillwise.llm.quality_classifier import fit_quality_classifier
from tillwise.llm.quality_rules import evaluate_quality
from tillwise.llm.simhash import find_near_duplicate_groups
from tillwise.llm.top_k import quantize, top_k_search
from tillwise.llm.toxicity import ToxicityModel, fit_toxicity
from tillwise.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillwise.llm.warc import read_archive, write_archive
from tillwise.session import make_scratch_path
from tillwise.sources.tables import TableSpec

DOCUMENTS, LABELS, PAGES, EMBEDDINGS = map(
    TableSpec, ("documents", "labels", "pages", "embeddings")
)

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIX_RECIPE = MixRecipe(weights=(3, 1, 2), total=1.5, max_epochs=2)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def quality_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signal counts and whether it passes the weighted quality rules."""
    evaluated = evaluate_quality(DOCUMENTS.load(spark, data_dir, spread=True))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = DOCUMENTS.load(spark, data_dir, spread=True)
    score = toxicity_model(spark, data_dir).score(col("text"))
    return _predict_holdout(docs, _is_toxicity_holdout(), score, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside a 20% holdout."""
    docs = DOCUMENTS.load(spark, data_dir, spread=True)
    is_holdout = _in_fold(0, of=5)
    positive_labels = LABELS.load(spark, data_dir).filter(
        ~is_holdout & (col("quality") == 1)
    )
    score = fit_quality_classifier(docs, positive_labels).score(col("text"))
    return _predict_holdout(docs, is_holdout, score, QUALITY_THRESHOLD)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load()
    round_trip = byte_bpe.pack_and_decode(
        byte_bpe.encode(col("text"), vocabulary), vocabulary
    )
    encoded = DOCUMENTS.load(spark, data_dir, spread=True).select(
        "doc_id", round_trip.alias("ids")
    )
    return encoded.select(
        "doc_id",
        (length("ids.packed") / 4).cast("long").alias("n_tokens"),
        sha2("ids.packed", 256).alias("ids_sha256"),
        sha2("ids.decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the corpus size."""
    return plan_mix(DOCUMENTS.load(spark, data_dir), MIX_RECIPE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to features of its URL."""
    return classify_urls(PAGES.load(spark, data_dir), URL_RULES)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = DOCUMENTS.load(spark, data_dir, spread=True)
    is_holdout = _in_fold(2, of=4)
    prediction = fit_language_model(docs.filter(~is_holdout)).predict(col("text"))
    predictions = docs.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = make_scratch_path(spark, "warc")
    write_archive(PAGES.load(spark, data_dir), archive_dir, min_revisit_bytes=0)
    records = read_archive(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


RECORD_TYPES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = DOCUMENTS.load(spark, data_dir, spread=True)
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""
    vector = quantize(col("embedding"), scale=256).alias("vector")
    vectors = EMBEDDINGS.load(spark, data_dir).select("vec_id", vector)
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH postings AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.weight * c.weight)::BIGINT AS score
    FROM postings q JOIN postings c USING (term)
    WHERE q.vec_id % 50 = 0 AND q.vec_id != c.vec_id GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the documents in ``data_dir``, excluding holdout labels."""
    labels = LABELS.load(spark, data_dir).filter(~_is_toxicity_holdout())
    return fit_toxicity(DOCUMENTS.load(spark, data_dir, spread=True), labels)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row's ``doc_id`` is in the given fold. Null ids belong to no fold."""
    return assign_fold(col("doc_id"), of).eqNullSafe(fold)


def _predict_holdout(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
