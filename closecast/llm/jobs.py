"""Corpus jobs. Each applies one operator with production settings to a full table in the data directory."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    format_string,
    inline,
    lit,
    size,
    struct,
)

from closecast.llm import (
    packing,
    phrases,
    pii,
    pii_labelers,
    quality,
    secret_scan,
    top_k,
    url_filter,
)
from closecast.llm.jaccard_join import shingle_join
from closecast.llm.lexical_search import LexicalIndex
from closecast.llm.mixing import Curriculum, assign_schedules_round_robin
from closecast.llm.nbsvm import NbSvmModel
from closecast.llm.simhash import SimHash
from closecast.llm.spans import span_summary
from closecast.llm.spot_signatures import SpotSigs
from closecast.llm.tables import read_table, stage, stage_with_cleanup
from closecast.llm.tokens import get_default_tokenizer_path
from closecast.llm.url_filter import ALLOW, BLOCK
from closecast.llm.warc.archive import archive_pages, read_page_index
from closecast.sources.workspace import create_scratch_folder

SITE_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Source weights at the start, middle and end of training, with means of 5, 2 and 1. High-weight sources decay,
# medium-weight sources peak halfway, and low-weight sources ramp up towards the end.
SCHEDULES = ((6, 5, 4), (1.5, 2.5, 1.5), (0.5, 0.75, 2))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

INSTRUCTION_LIMITS = packing.Limits(tokens=4096, segments=16, loss_tokens=3072)

NUM_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 50
VECTOR_SCALE = 256


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document with SpotSigs and label it with the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spot_sigs = SpotSigs()
    return stage_with_cleanup(
        spark,
        lambda: spot_sigs.classes(stage(spot_sigs.sign(docs).drop("text"), "signed")),
        "fingerprints",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and count those that appear live, using the `source` column as the owner."""
    scanned = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )

    def count_secrets(verdict: str) -> Column:
        return size(
            F.filter("secrets", lambda secret: secret["verdict"] == verdict)
        ).cast("long")

    return scanned.select(
        "doc_id",
        *span_summary(col("secrets"), secret_scan.BASE_KINDS),
        count_secrets(secret_scan.LIVE).alias("n_live"),
        count_secrets(secret_scan.EXAMPLE).alias("n_examples"),
        array_join("secrets.verdict", ",").alias("verdicts"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.with_quality_score(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append pages to the WARC files in `output_dir`, with duplicate payloads as revisits, and read back the index."""
    archive_dir = output_dir or create_scratch_folder(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_page_index(spark, archive_dir)


def url_verdicts(
    spark: SparkSession, data_dir: str, rule_lists: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by URL. Site rules take precedence over the rule lists.

    `rule_lists` is a file or folder of ad-blocking lists, hosts files or domains to add to the built-in list.
    """
    rule_lines = [
        *url_filter.BLOCKED_PATTERNS,
        *(
            url_filter.EXCEPTION_PREFIX + pattern
            for pattern in url_filter.ALLOWED_PATTERNS
        ),
    ]
    rules = url_filter.compile_site_rules(
        _create_literal_df(spark, SITE_RULES, "action", "host", "path")
    )
    rules = rules.unionByName(
        url_filter.compile_blocklist_rules(
            _create_literal_df(spark, zip(rule_lines), "value")
        )
    )
    if rule_lists:
        rules = rules.unionByName(url_filter.read_rules(spark, rule_lists))
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by their weight schedules and report the words sampled from each document and their positions."""
    return build_curriculum(read_table(spark, data_dir, "documents")).report()


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the `k` nearest neighbours of every 50th embedding by inner product, after 8-bit quantization."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", top_k.quantize("embedding", VECTOR_SCALE).alias("embedding")
    )
    return top_k.find_nearest_neighbors(
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    clusters = stage_with_cleanup(
        spark,
        lambda: shingle_join(read_table(spark, data_dir, "documents")).classes(),
        "classes",
    )
    return clusters.select(
        "doc_id", col("size").alias("n_shingles"), col("class_id").alias("component_id")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return build_packed_pieces(docs, tokenizer_path).drop("ids")


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all conversations into sequences for instruction tuning, with loss computed only on the responses."""
    turns = read_table(spark, data_dir, "conversations")
    examples = packing.tokenize_conversations(
        turns, tokenizer_path or get_default_tokenizer_path(), INSTRUCTION_LIMITS
    )
    return packing.pack_sequences(examples, INSTRUCTION_LIMITS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate labeler reliabilities on all documents, then detect the PII spans in each."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.find_pii(docs, pii.train_span_model(docs))
    max_probability = array_max("pii.probability").alias("max_probability")
    return detections.select(
        "doc_id", *span_summary(col("pii"), pii_labelers.BASE_KINDS), max_probability
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document with SimHash and label it with the smallest id in its near-duplicate cluster."""
    clusters = stage_with_cleanup(
        spark,
        lambda: SimHash().classes(read_table(spark, data_dir, "documents")),
        "classes",
    )
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters.select(
        "doc_id", hex_fingerprint, col("class_id").alias("component_id")
    )


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Retrieve the top `k` documents by BM25 for each benchmark item to detect benchmark contamination."""
    docs = read_table(spark, data_dir, "documents")
    queries = read_table(spark, data_dir, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    ranked = stage_with_cleanup(
        spark, lambda: LexicalIndex.build(docs).search(queries, k), "matches"
    )
    return ranked.withColumnRenamed("query_id", "item_id")


def collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100, top: int = 2000
) -> DataFrame:
    """Return each language's top collocations: frequent phrases ranked by how far above chance their words co-occur."""
    docs = read_table(spark, data_dir, "documents")
    top_phrases = stage_with_cleanup(
        spark,
        lambda: phrases.rank(phrases.frequent_phrases(docs, min_count), top),
        "collocations",
    )
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    return top_phrases.select(
        "lang", "rank", "phrase", *column_aliases, "score", "cut"
    ).withColumnsRenamed(column_aliases)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> NbSvmModel:
    """Train the quality classifier, excluding the held-out fold."""
    return quality.train_classifier(docs, labels.where(~_is_held_out()))


def build_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum using the production schedules, budget and epoch limit."""
    return Curriculum(
        docs, assign_schedules_round_robin(docs, SCHEDULES), MIX_BUDGET, MAX_EPOCHS
    )


def build_packed_pieces(
    docs: DataFrame, tokenizer_path: str | None = None, apart_by: str | None = None
) -> DataFrame:
    """Pack documents into sequences using the production limits and return one row per piece."""
    packed = packing.pack_documents(
        docs, tokenizer_path or get_default_tokenizer_path(), apart_by=apart_by
    )
    packed = packed.withColumn("ids_crc32", crc32("ids")).withColumnRenamed(
        "text_tokens", "doc_tokens"
    )
    leading_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packed.select(
        *leading_cols, *(name for name in packed.columns if name not in leading_cols)
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, avoiding deserialization in a Python worker."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(values)).toDF(*columns)
