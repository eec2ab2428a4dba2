"""Write pages to WARC archives with deduplicated payloads, and read them back."""

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from closecast.llm.columns import empty_if_null
from closecast.llm.skew import skew_join_aggregate
from closecast.llm.tables import stage
from closecast.llm.warc.records import format_date
from closecast.llm.warc.source import read_warc, write_warc
from closecast.partitioning import broadcast_if_fits

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit record whose payload is identical to that of another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: object,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html`. Other columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id, then URL, is written as a response and the others as revisits of it.
    The header for a null id or URL is omitted. Rows that are duplicates in all three columns produce identical
    records. `options` are passed to `write_warc`.
    """
    date = format_date(captured_at or datetime.now())
    captures_df = (
        pages.select(
            "page_id",
            col("url").alias("target_uri"),
            empty_if_null("html").cast("binary").alias("payload"),
        )
        .withColumns({"sha1": F.sha1("payload"), "bytes": length("payload")})
        .withColumn(
            "record_id", _record_id(col("page_id"), col("target_uri"), col("sha1"))
        )
    )

    # Find duplicates by digest to avoid shuffling the payloads.
    canonical_record = F.max(struct("page_id", "target_uri", "record_id")).alias(
        "original"
    )
    digest_counts_df = (
        captures_df.where(col("bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(canonical_record, count("*").alias("n"))
    )
    originals_df = stage(
        digest_counts_df.where(col("n") > 1).drop("n"), "repeated-payloads"
    )
    captures_df = captures_df.join(broadcast_if_fits(originals_df), "sha1", "left")

    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    records_df = captures_df.select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "record_id",
        lit(date).alias("date"),
        "target_uri",
        concat(lit("sha1:"), _hex_to_base32(col("sha1"))).alias("payload_digest"),
        when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        when(is_revisit, col("original.target_uri")).alias("refers_to_target_uri"),
        when(is_revisit, date).alias("refers_to_date"),
        "page_id",
        lit("application/http; msgtype=response").alias("content_type"),
        format_string(http_headers, "bytes").alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records_df, path, **options)


def read_page_index(spark: SparkSession, path: str) -> DataFrame:
    """List an archive's pages: `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`.

    The size and base32 SHA-1 are computed from the stored payload. A revisit takes them from the response it
    references, whose page id is in `refers_to`. They are null if that response is missing.
    """
    responses = _read_records_of_type(
        spark, path, RESPONSE, "record_id string, payload binary"
    )
    payload_stats_df = responses.withColumn("sha1", F.sha1("payload")).select(
        "record_id",
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        _hex_to_base32(col("sha1")).alias("payload_digest"),
    )
    return _resolve_revisits(
        stage(payload_stats_df, "responses"),
        _read_records_of_type(spark, path, REVISIT, "refers_to string"),
    )


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return the `page_id`, `url` and `html` of every page in an archive, including revisits."""
    responses = _read_records_of_type(
        spark, path, RESPONSE, "record_id string, target_uri string, payload binary"
    )
    pages = _resolve_revisits(
        responses,
        _read_records_of_type(
            spark, path, REVISIT, "refers_to string, target_uri string"
        ),
    )
    return pages.select(
        "page_id",
        col("target_uri").alias("url"),
        col("payload").cast("string").alias("html"),
    )


def _read_records_of_type(
    spark: SparkSession, path: str, record_type: str, columns_ddl: str
) -> DataFrame:
    schema = f"record_type string, page_id bigint, {columns_ddl}"
    return read_warc(spark, path, schema, col("record_type") == record_type).drop(
        "record_type"
    )


def _resolve_revisits(responses: DataFrame, revisits: DataFrame) -> DataFrame:
    """Union responses and revisits, filling each revisit's missing columns from the response it references."""
    inherited_columns = [
        name for name in responses.columns if name not in revisits.columns
    ]
    originals_df = responses.select(
        *inherited_columns, col("page_id").alias("original_page")
    ).dropDuplicates(["record_id"])
    resolved_df = skew_join_aggregate(
        revisits.withColumnRenamed("refers_to", "record_id"),
        originals_df,
        "record_id",
        "left",
    )
    resolved_df = resolved_df.withColumnRenamed(
        "original_page", "refers_to"
    ).withColumn("record_type", lit(REVISIT))
    combined_df = responses.withColumn("record_type", lit(RESPONSE)).unionByName(
        resolved_df, allowMissingColumns=True
    )
    return combined_df.drop("record_id")


def _record_id(*key_columns: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same ids."""
    digest = md5(to_json(struct(*key_columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to base32 in 40-bit chunks."""
    digits = concat(
        *(
            lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 41, 10)
        )
    )
    return translate(
        digits,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )
