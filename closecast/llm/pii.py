"""Finding personal data by weak supervision. All work on the corpus is done by built-in functions.

1. Regex, gazetteer and context labelers vote on every candidate span (`pii_labelers`).
2. One aggregation counts, over all documents, how often each combination of kind, votes and traits occurs. There
   are at most 3^5 * 2^5 of them per kind, whatever the size of the corpus.
3. On those counts, expectation-maximisation estimates each labeler's reliability for each kind (`label_model`).
4. Its posteriors are the soft labels of a logistic span classifier, which also sees traits that no labeler does.
5. The classifier's weights go back into the query as literals. Marking and redacting need no shuffle.

Emails, IP addresses, card numbers and international phone numbers that pass their checks are always reported, and
those that fail them never. The classifier rates these, and decides on all other spans that some labeler votes for.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    col,
    concat,
    exp,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from closecast.llm.columns import empty_if_null
from closecast.llm.label_model import PRIOR_PSEUDO_COUNT, LabelModel, fit_label_model
from closecast.llm.logistic import fit_logistic
from closecast.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    SPAN_FEATURES,
    label_candidate_spans,
)
from closecast.llm.spans import redact, drop_nested_spans

MIN_PROBABILITY = 0.5

# The weights of a plain majority vote. Training starts from them, and is drawn back towards them.
_MAJORITY_VOTE_WEIGHTS = np.array(
    [-1.0, *[2.0] * len(LABELERS), *[-2.0] * len(LABELERS), *[0.0] * len(SPAN_FEATURES)]
)


@dataclass(frozen=True)
class SpanModel:
    """By kind, what was learned about the labelers, and the classifier's weights.

    These are for a constant, each labeler's vote for, each one's vote against, and the traits.
    """

    label_models: dict[str, LabelModel]
    weights: dict[str, list[float]]

    def reliabilities(self, kind: str) -> dict[str, float]:
        """How often each labeler is estimated to be right when it votes on this kind."""
        return dict(zip(LABELERS, self.label_models[kind].reliabilities.tolist()))


def train_span_model(docs: DataFrame) -> SpanModel:
    """Learn from all candidates in all values of `text`. Repeated rows count each time; no rows give the prior."""
    candidates = docs.select(inline(label_candidate_spans(empty_if_null("text"))))
    patterns = sorted(candidates.groupBy("kind", "votes", "traits").count().collect())
    label_models, weights = {}, {}
    for number, kind in enumerate(PII_KINDS):
        rows = [row for row in patterns if row["kind"] == number]
        votes = np.array([row["votes"] for row in rows], int).reshape(-1, len(LABELERS))
        traits = np.array([row["traits"] for row in rows], float).reshape(
            -1, len(SPAN_FEATURES)
        )
        counts = np.array([row["count"] for row in rows], float)
        label_models[kind.name] = fit_label_model(votes, counts)
        seen = (
            _build_features(votes, traits),
            label_models[kind.name].posteriors(votes),
            counts,
        )
        examples = map(np.concatenate, zip(seen, _generate_prior_examples()))
        weights[kind.name] = fit_logistic(
            *examples, _MAJORITY_VOTE_WEIGHTS, ridge=1.0
        ).tolist()
    return SpanModel(label_models, weights)


def pii_spans(
    text: Column | str, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> Column:
    """A text's personal data as structs of `kind`, `start`, `end` and `probability`, by start and then kind.

    A null or empty text has none. Spans may overlap, but the classifier adds none inside an earlier one.
    """
    names = lit([kind.name for kind in PII_KINDS])
    strict = lit([kind.strict for kind in PII_KINDS])
    conclusive = lit([kind.conclusive for kind in PII_KINDS])
    weights = array(*(lit(model.weights[kind.name]) for kind in PII_KINDS))

    def classify(span: Column) -> Column:
        votes, kind = span["votes"], span["kind"]
        in_favour = transform(votes, lambda vote: vote > 0)
        against = transform(votes, lambda vote: vote < 0)
        features = concat(array(lit(True)), in_favour, against, span["traits"])
        terms = zip_with(
            features,
            weights[kind],
            lambda holds, weight: when(holds, weight).otherwise(0.0),
        )
        probability = 1 / (
            1 + exp(-aggregate(terms, lit(0.0), lambda total, term: total + term))
        )
        is_invalid = strict[kind] & (votes[LABELERS.index("format")] < 0)
        is_found = ~is_invalid & (
            conclusive[kind]
            | (array_contains(votes, 1) & (probability >= min_probability))
        )
        found = struct(
            names[kind].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            probability.alias("probability"),
        )
        return when(is_found, found)

    spans = array_compact(
        transform(sort_array(label_candidate_spans(empty_if_null(text))), classify)
    )
    return drop_nested_spans(
        spans, [kind.name for kind in PII_KINDS if not kind.conclusive]
    )


def find_pii(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Every row with the spans of its `text` in `pii`, replacing a column of that name."""
    return docs.withColumn("pii", pii_spans("text", model, min_probability))


def redact_pii(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Every row with the personal data in its `text` replaced by marks such as `[EMAIL]`. Null stays null."""
    return docs.withColumn(
        "text", redact(col("text"), pii_spans("text", model, min_probability))
    )


def _build_features(votes: np.ndarray, traits: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(votes)), votes == 1, votes == -1, traits])


def _generate_prior_examples() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans with one or two votes and any traits, labelled by the label model that has seen no data.

    A corpus in which some labeler never votes, such as one without cued names, so can't teach that it is void.
    """
    patterns = [
        votes
        for votes in product((-1, 0, 1), repeat=len(LABELERS))
        if 1 <= np.count_nonzero(votes) <= 2
    ]
    votes, traits = map(
        np.array, zip(*product(patterns, product((0, 1), repeat=len(SPAN_FEATURES))))
    )
    labels = fit_label_model(votes[:0], np.empty(0)).posteriors(votes)
    return (
        _build_features(votes, traits),
        labels,
        np.full(len(votes), PRIOR_PSEUDO_COUNT / 2 ** len(SPAN_FEATURES)),
    )
