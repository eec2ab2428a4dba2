from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, inline, lit

import corpus_pipeline
from closecast.llm.secret_scan import BASE_KINDS, scan_secrets
from closecast.llm.tables import read_table, stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    TEXT_SCHEMA,
    replace_random_words,
    make_dataframe,
    generate_prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "key",
    "size",
    "unit",
    "position",
    "pii",
    "start",
    "shard",
)

CLEAN_DOCS = {n: generate_prose(n, 80 + n) for n in range(90)}
# Synthetic test data: corrupted prose, duplicates, PII and a password.
LOW_QUALITY_DOCS = {
    100 + n: "### ".join(generate_prose(100 + n, 80).split()) for n in range(30)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: replace_random_words(CLEAN_DOCS[2], 0, 1)}
PII_DOCS = {
    300: f"{generate_prose(300, 80)} mail kim@mail.example.org today, password=t0p-s3cret"
}
EDGE_CASE_DOCS = {400: None, 401: "", 402: generate_prose(402, 30_000)}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list[dict]]:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS))
        for n in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2] + list(EDGE_CASE_DOCS)
    ]
    pq.write_table(
        make_dataframe(spark, labels, LABEL_SCHEMA).toArrow(),
        data_dir / "labels.parquet",
    )
    texts = [
        *(
            CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | PII_DOCS | EDGE_CASE_DOCS
        ).items(),
        (5, CLEAN_DOCS[5]),
    ]
    rows = [
        (n, text, None, ("a", "b", None)[n % 3], text if text is None else len(text))
        for n, text in texts
    ]
    docs = make_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )
    results = {"input": docs.toArrow().to_pylist()}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, str(data_dir)), name)
        results[name] = docs.toArrow().to_pylist()
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_stages_before_packing_preserve_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(outputs[name][0]) == list(outputs["input"][0])
        assert {
            row[column] for row in outputs[name] for column in CONFLICTING_COLUMNS
        } == {"extra"}


def test_quality_filter_drops_only_low_quality_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["quality"]) == Counter(
        list(LOW_QUALITY_DOCS)
    )


def test_deduplication_keeps_one_document_per_cluster(outputs):
    assert ids(outputs["quality"]) - ids(outputs["near_duplicates"]) == Counter(
        [*DUPLICATE_DOCS, 5]
    )


def test_redaction_changes_only_pii_and_credentials(outputs):
    (redacted_row,) = [
        row for row in outputs["pii"] if row not in outputs["near_duplicates"]
    ]
    assert (
        redacted_row["text"]
        == f"{generate_prose(300, 80)} mail [EMAIL] today, [ASSIGN]"
    )
    assert redacted_row["n_chars"] == len(redacted_row["text"])
    assert ids(outputs["pii"]) == ids(outputs["near_duplicates"])


def test_mixing_upsamples_redacted_documents(outputs):
    texts = {row["doc_id"]: row["text"] for row in outputs["pii"]}
    truncated_rows = [row for row in outputs["mixing"] if row not in outputs["pii"]]
    assert len({row["source"] for row in truncated_rows}) == len(truncated_rows)
    assert all(
        texts[row["doc_id"]].startswith(f"{row['text']} ")
        and row["n_chars"] == len(row["text"])
        for row in truncated_rows
    )
    assert max(ids(outputs["mixing"]).values()) == 2


def test_packing_includes_every_mixed_row(outputs):
    first_chunks = [chunk for chunk in outputs["packing"] if chunk["start"] == 0]
    assert ids(first_chunks) == ids(outputs["mixing"])
    assert sum(len(chunk["ids"]) for chunk in outputs["packing"]) == 4 * sum(
        chunk["doc_tokens"] for chunk in first_chunks
    )


def test_packing_preserves_training_order(spark, tmp_path: Path):
    rows = [
        (n * 7 % 300, generate_prose(n, 20 + n % 50 * (3 - n // 100)))
        for n in range(300)
    ]
    for name, start in {"a": 0, "b": 100, "c": 200}.items():
        pq.write_table(
            make_dataframe(spark, rows[start : start + 100], TEXT_SCHEMA).toArrow(),
            tmp_path / f"{name}.parquet",
        )
    chunks = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(str(tmp_path)), str(tmp_path)
    ).collect()
    positions = {doc_id: position for position, (doc_id, _) in enumerate(rows)}
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.shard, chunk.sequence_id))
    first_doc_positions = [
        positions[chunk.doc_id] for chunk in sorted_chunks if chunk.offset == 0
    ]
    assert len(first_doc_positions) > 20 and first_doc_positions == sorted(
        first_doc_positions
    )
    assert {(chunk.shard[0], positions[chunk.doc_id] // 100) for chunk in chunks} == {
        ("a", 0),
        ("b", 1),
        ("c", 2),
    }


def test_redaction_removes_all_base_secrets_from_sample_data(spark, sample_dir):
    def count_base_secrets(docs) -> int:
        secrets_df = scan_secrets(docs, "doc_id", "source").select(inline("secrets"))
        return secrets_df.where(col("kind").isin(*BASE_KINDS)).count()

    docs = read_table(spark, sample_dir, "documents").drop("n_chars")
    redacted_df = stage(
        corpus_pipeline.redact_personal_data(spark, docs, sample_dir), "redacted"
    )
    assert count_base_secrets(docs) > 0 == count_base_secrets(redacted_df)


def test_empty_tables(spark, tmp_path: Path):
    pq.write_table(
        make_dataframe(spark, [], DOCUMENT_SCHEMA).toArrow(),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        make_dataframe(spark, [], LABEL_SCHEMA).toArrow(), tmp_path / "labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
