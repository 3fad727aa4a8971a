"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ordermart.llm.storage import store
from tests.llm.support import documents, random_text, random_sentences
from tests.support import collect_rows

FOOTER = "Thank you for reading this page of ours."


def write_labels(data_dir, quality: dict[int, int]) -> None:
    columns = {
        "doc_id": pa.array(quality, pa.int64()),
        "quality": pa.array(quality.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")


def test_each_stage_removes_expected_records(spark, tmp_path):
    clean = {i: f"{random_sentences(i, 4 + i % 9)}\n{FOOTER}" for i in range(120)}
    # Deliberately corrupted documents, and a duplicate with different line breaks.
    corrupted = {
        i: random_text(i, 80).upper().replace(" ", "!! ") for i in range(120, 160)
    }
    words = random_sentences(8, 12).split()
    rewrapped = "\n".join(
        " ".join(words[max(i, 0) : i + 12]) for i in range(-6, len(words), 12)
    )
    edge_cases = {
        200: clean[7],
        201: rewrapped,
        202: None,
        203: "",
        None: random_sentences("no id", 6),
    }
    edge_cases[204] = random_sentences("long", 2000)
    texts = clean | corrupted | edge_cases
    write_labels(
        tmp_path,
        {doc_id: int(doc_id not in corrupted) for doc_id in [*range(0, 160, 2), 204]},
    )
    rows = [
        (doc_id, text, "en", ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]

    docs = documents(spark, [*rows, rows[1]])
    input_dtypes, outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, str(tmp_path)), name)
        outputs.append(collect_rows(docs))
    filtered, line_deduped, doc_deduped, mixed, _ = (
        Counter(row["doc_id"] for row in output) for output in outputs
    )

    assert filtered == Counter([*clean, 1, 200, 201, 204, None])
    assert filtered - line_deduped == Counter([200])
    assert [row["doc_id"] for row in outputs[1] if FOOTER in row["text"]] == [0]
    assert line_deduped - doc_deduped == Counter([201])
    assert set(mixed) < set(doc_deduped) and (mixed[2], mixed[1]) == (3, 6)
    assert Counter(row["doc_id"] for row in outputs[-1] if row["piece"] == 0) == mixed


def test_sample_corpus_is_packed_into_nearly_full_sequences(spark, data_dirs):
    pieces = corpus_pipeline.run(spark, data_dirs["sf0.001"]).toPandas()
    token_counts = pieces.groupby("sequence_id").length.sum()
    assert token_counts.max() == 1024 and token_counts.mean() > 0.95 * 1024
    assert (pieces.ids.map(len) == 4 * pieces.length).all()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, {})
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
