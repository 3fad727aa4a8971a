"""Corpus queries with production settings. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import mixing
from ordermart.llm.language import fit_language_identifier
from ordermart.llm.licenses import scan_licenses
from ordermart.llm.line_dedup import deduplicate_lines
from ordermart.llm.near_duplicates import MinHashSettings, near_duplicate_groups
from ordermart.llm.neighbours import build_index, search_index
from ordermart.llm.packing import pack_pieces
from ordermart.llm.quality_classifier import score_quality
from ordermart.llm.quality_rules import evaluate_quality_rules
from ordermart.llm.storage import read_table
from ordermart.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from ordermart.llm.url_filter import evaluate_url_rules, url_rules

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# Generic license names that are always reported, even if a more specific rule also matches.
BASE_LICENSE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 80% that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    predictions = fit_language_identifier(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "rejected",
        F.col("bits").alias("bits_per_symbol"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the matching rule."""
    return evaluate_url_rules(
        read_table(spark, data_dir, "pages"), url_rules(spark, URL_RULES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules for its language and source."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHashSettings(shingle_words=4))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return build_mixture_plan(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.where("vec_id % 20 = 0"), k=20
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of base license phrases."""
    base_matches = F.filter(
        "detections", lambda detection: detection.pattern.isin(*BASE_LICENSE_PHRASES)
    )
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on labels not ``held_out``."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", predicted
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels, excluding the 25% held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_is_label_held_out())


def build_mixture_plan(docs: DataFrame) -> DataFrame:
    """Plan a mixture the same size as the corpus, with cyclic source weights 1, 2, 3, 1, ..."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE)
    )
    return mixing.plan_mixture(sizes, targets)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the production tokenizer and add a token id checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_label_held_out() -> Column:
    return _fold_id(4) == 2
