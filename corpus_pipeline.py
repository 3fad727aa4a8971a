"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so an
executor failure recomputes at most part of one stage. All stages but the last return documents.

Edge cases: null and blank texts score 0 and are dropped in the first stage; a null source is mixed
as a separate source; duplicate rows are treated identically and each is packed; empty input gives
empty output; and extra columns pass through all stages but the last.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import queries
from ordermart.llm.line_dedup import deduplicate_lines
from ordermart.llm.mixing import apply_mixture
from ordermart.llm.near_duplicates import MinHashSettings, drop_near_duplicates
from ordermart.llm.packing import pack_pieces
from ordermart.llm.quality_classifier import drop_low_quality
from ordermart.llm.storage import read_table, store
from ordermart.sources.scratch import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, queries.load_training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents with no remaining lines."""
    return deduplicate_lines(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHashSettings(threshold=0.8, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; copies keep their document id."""
    return apply_mixture(docs, queries.build_mixture_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document piece with its token ``ids`` and position in a packed sequence."""
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
