"""Text quality classifier: an SVM on naive Bayes n-gram features (NBSVM).

Text is tokenized into words, punctuation runs and line breaks. The features are hashed token unigrams and bigrams,
word shape n-grams up to trigrams (case, length and whether a word repeats the previous one), and the order of
magnitude of the text's length. Word shapes let the model generalize low-quality patterns to out-of-vocabulary
words. For a given model, a score depends only on the document's full text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, struct, xxhash64

from closecast.hashing import GOLDEN_GAMMA, mix64
from closecast.llm import words
from closecast.llm.logistic import sigmoid
from closecast.llm.nbsvm import NbSvmModel, fit_calibrated

FEATURE_BITS = 20
MIN_SCORE = 0.3

_SPACE, _WORD, _PUNCTUATION, _LINE_BREAK = range(4)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isspace():
        return _LINE_BREAK if character == b"\n" else _SPACE
    return _WORD if byte > 127 or character.isalnum() else _PUNCTUATION


_TOKEN_CLASSES = bytes(map(_classify_byte, range(256)))
_CASE_CLASSES = np.array(
    [bytes([byte]).isupper() + 2 * bytes([byte]).isdigit() for byte in range(256)],
    np.uint8,
)
_LENGTH_CLASSES = np.array([0, 0, 0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 4], np.uint8)


@dataclass(frozen=True)
class TrainingConfig:
    """The hinge loss cost and the size limits of the training sample, which is fitted in a single task.

    Labelled rows are sampled in order of their ID hash until `max_rows` rows or `max_features` features are reached.
    """

    cost: float = 1.0
    max_rows: int = 10_000
    max_features: int = 30_000_000


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> NbSvmModel:
    """Train on the documents that have a `quality` of 0 or 1 in `labels`, joined on `doc_id`.

    Duplicate labels count once. Labels that are null, conflict or have no matching document are ignored.
    With no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int").alias("quality"))
        .where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where(col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(config.max_rows)
    )

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return words.build_list_array(
            [extract_ngram_features(*chunk) for chunk in words.iter_text_slices(texts)],
            np.int32,
        )

    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = examples.select(
        "draw", "quality", extract_features("text").alias("features")
    ).distinct()
    single_partition = examples.repartition(1).sortWithinPartitions("draw", "features")
    schema = "ratios binary, weights binary, bias double"
    (model,) = single_partition.mapInArrow(
        lambda batches: _fit(batches, config), schema
    ).collect() or [None]
    if model is None:
        return NbSvmModel(*np.zeros((2, 2**FEATURE_BITS), np.float32), 0.0)
    return NbSvmModel(
        np.frombuffer(model.ratios, np.float32),
        np.frombuffer(model.weights, np.float32),
        model.bias,
    )


def with_quality_score(docs: DataFrame, model: NbSvmModel) -> DataFrame:
    """Add or replace the `score` column with the probability that `text` is high quality.

    Null text is scored as an empty string.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        local_model = NbSvmModel(*broadcast_params.value)
        margins = [
            local_model.margins(*extract_ngram_features(*chunk))
            for chunk in words.iter_text_slices(texts)
        ]
        return pa.array(sigmoid(np.concatenate([np.empty(0), *margins])))

    return docs.withColumn("score", score_texts("text"))


def filter_by_quality(
    docs: DataFrame, model: NbSvmModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    scored = with_quality_score(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("score") >= min_score).select("row.*")


def extract_ngram_features(
    data: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text in a slice, concatenated, and the feature count per text."""
    starts, lengths = words.find_byte_class_runs(data, offsets, _TOKEN_CLASSES)
    tokens = words.hash_runs(data.lower(), starts, lengths)
    token_counts = np.diff(np.searchsorted(starts, offsets))

    # Pack the text index and feature index into one key, so a single sort deduplicates the features of all texts.
    text_keys = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
    token_text_keys = np.repeat(text_keys[:-1], token_counts)
    magnitudes = np.log2(token_counts + 1).astype(np.uint64)
    keys = [text_keys[:-1] | _hash_to_feature_index(mix64(~magnitudes))]
    for unigrams, max_n in (
        (tokens, 2),
        (_hash_word_shapes(data, starts, lengths, tokens, token_text_keys), 3),
    ):
        ngrams = unigrams
        keys.append(token_text_keys | _hash_to_feature_index(ngrams))
        for shift in range(1, max_n):
            ngrams = ngrams[:-1] * GOLDEN_GAMMA + unigrams[shift:]
            keys.append(
                (token_text_keys[shift:] | _hash_to_feature_index(ngrams))[
                    token_text_keys[shift:] == token_text_keys[:-shift]
                ]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return (keys & (2**FEATURE_BITS - 1)).view(np.int32), np.diff(
        np.searchsorted(keys, text_keys)
    )


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)


def _hash_word_shapes(
    data: bytes,
    starts: np.ndarray,
    lengths: np.ndarray,
    tokens: np.ndarray,
    token_text_keys: np.ndarray,
) -> np.ndarray:
    """Return a hash of each word's shape. Non-word tokens keep their token hash."""
    byte_values = np.frombuffer(data, np.uint8)
    first_bytes = byte_values[starts]
    last_bytes = byte_values[starts + lengths - 1]
    is_repeat = np.zeros(len(tokens), np.uint8)
    is_repeat[1:] = (tokens[1:] == tokens[:-1]) & (
        token_text_keys[1:] == token_text_keys[:-1]
    )
    length_class = _LENGTH_CLASSES[np.minimum(lengths, len(_LENGTH_CLASSES) - 1)]
    shapes = (
        _CASE_CLASSES[first_bytes]
        | _CASE_CLASSES[last_bytes] << 2
        | is_repeat << 4
        | length_class << 5
    )
    is_word = np.frombuffer(_TOKEN_CLASSES, np.uint8)[first_bytes] == _WORD
    return np.where(is_word, mix64(np.arange(1, 257, dtype=np.uint64))[shapes], tokens)


def _fit(
    batches: Iterable[pa.RecordBatch], config: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    rows, labels, feature_count = [], [], 0
    for batch in batches:
        for features, quality in zip(batch["features"], batch["quality"].to_pylist()):
            if len(rows) < config.max_rows and feature_count < config.max_features:
                rows.append(features.values.to_numpy())
                labels.append(quality == 1)
                feature_count += len(features)
    model = fit_calibrated(rows, np.array(labels, bool), 2**FEATURE_BITS, config.cost)
    yield pa.record_batch(
        {
            "ratios": [model.ratios.tobytes()],
            "weights": [model.weights.tobytes()],
            "bias": [model.bias],
        }
    )
