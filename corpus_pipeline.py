"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the data folder. All stages but the last preserve their
input columns, whatever their names. Every stage reads texts of any length without truncation, accepts nulls in any
column, and returns empty output for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    length,
    regexp_replace,
    substring_index,
    zeroifnull,
)

from closecast.cli import main
from closecast.llm import jobs, pii, quality, secret_scan, spans
from closecast.llm.jaccard_join import drop_near_duplicates
from closecast.llm.memory import release_memory
from closecast.llm.tables import read_table, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop the documents it rejects.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If there are no labels,
    all documents are kept.
    """
    release_memory(spark)
    return quality.filter_by_quality(
        docs, jobs.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id (nulls last) in each cluster of exact and near duplicates.

    Null and empty texts never match other documents, so they are kept. Rows with the same id and text are kept once.
    """
    release_memory(spark)
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders such as `[EMAIL]`. Overlapping spans use the first placeholder.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    release_memory(spark)
    sensitive_spans = spans.merge_spans(
        pii.pii_spans("text", pii.train_span_model(docs)),
        secret_scan.find_high_confidence_secrets("text"),
    )
    return _apply_and_update_n_chars(
        docs,
        lambda df: df.withColumn("text", spans.redact(col("text"), sensitive_spans)),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet each source's target, and sort them into training order.

    A null source is treated like any other. Null and empty texts are dropped, and duplicate rows are sampled together.
    If whole documents would miss a source's target by more than 1%, its last document is truncated.
    """
    release_memory(spark)
    return _apply_and_update_n_chars(docs, lambda df: jobs.build_curriculum(df).rows())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Each input file is packed separately, and `shard` is derived from its name.

    Sorting by `shard` and `sequence_id` therefore gives the training order. All rows are packed, including duplicates,
    and null text is treated as empty. Columns other than `doc_id` and `text` are ignored.
    """
    # Spark zero-pads part numbers to only five digits, so files from part 100000 onward would sort out of order.
    padded_name = regexp_replace(
        substring_index(input_file_name(), "/", -1), r"\Apart-", "part-00000"
    )
    shard = regexp_replace(
        padded_name, r"\Apart-0*(\d{10})-[0-9a-f-]{36}", "part-$1"
    ).alias("shard")
    return jobs.build_packed_pieces(
        docs.select("doc_id", "text", shard), apart_by="shard"
    )


def _apply_and_update_n_chars(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may modify `text`, and adjust `n_chars`, if present, by the change in length."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    text_length = zeroifnull(length("text"))
    offset_df = docs.withColumn("n_chars", col("n_chars") - text_length)
    return transform(offset_df).withColumn("n_chars", col("n_chars") + text_length)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    raise SystemExit(main(commands={"run": run}, package=__name__))
