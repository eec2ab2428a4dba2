"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from closecast.llm import jobs
from closecast.llm.label_model import fit_label_model
from closecast.llm.pii import find_pii, redact_pii, train_span_model
from closecast.llm.pii_labelers import BASE_KINDS
from closecast.llm.spans import span_summary
from closecast.llm.tables import read_table
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_native_plan,
    index_by_id,
    make_dataframe,
    generate_prose,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def reference_base_spans(text: str | None) -> str:
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return ",".join(f"{BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def assert_base_spans(actual: dict, texts: dict) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        expected = reference_base_spans(texts[doc_id])
        assert (
            ",".join(
                s for s in row["spans"].split(",") if s.split(":")[0] in BASE_KINDS
            )
            == expected
        )
        assert row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            expected.count(f"{kind}:") for kind in BASE_KINDS
        ]


@pytest.fixture(scope="module")
def untrained(spark):
    return train_span_model(make_dataframe(spark, [], TEXT_SCHEMA))


def test_base_spans_match_regex_reference(spark, untrained):
    fragments = "a@b.c @ . . - + x 😀 é 1 25 0255 256 1.2.3 4111111111111111 4111-1111-1111-1111 +1 (202) 555-0143".split()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=50)) for _ in range(500)
    ]
    texts = dict(
        enumerate([*texts, None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"])
    )
    pii_df = find_pii(make_dataframe(spark, texts.items(), TEXT_SCHEMA), untrained)
    assert_native_plan(pii_df)
    assert_base_spans(
        index_by_id(pii_df.select("doc_id", *span_summary(col("pii"), BASE_KINDS))),
        texts,
    )


def test_job_detects_only_injected_pii(spark, sample_dir, sample_documents):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    actual = index_by_id(jobs.personal_data_spans(spark, sample_dir))
    assert_base_spans(actual, texts)
    kinds = {
        span.split(":")[0]
        for row in actual.values()
        for span in row["spans"].split(",")
        if span
    }
    assert kinds <= {*BASE_KINDS, "grouped_card", "grouped_phone"}


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.7])
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)
    votes = true_labels[:, None] * np.where(
        rng.random((len(true_labels), 4)) < accuracies, 1, -1
    )
    votes *= rng.random(votes.shape) < [0.9, 0.7, 0.9, 0.8]
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.reliabilities == pytest.approx(accuracies, abs=0.02)
    assert model.positive_share == pytest.approx(0.3, abs=0.02)
    model_accuracy = np.mean((model.posteriors(votes) > 0.5) == (true_labels > 0))
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (true_labels > 0))
    assert model_accuracy > majority_vote_accuracy + 0.03


def test_abstentions_do_not_label_span_positive():
    votes = np.array([[0, 0, 0], [-1, 0, 0], [0, -1, -1], [0, -1, 0], [0, 0, 1]])
    posteriors = fit_label_model(votes, np.array([5000, 900, 60, 80, 30])).posteriors(
        votes
    )
    assert (posteriors > 0.5).tolist() == [False, False, False, False, True]


def test_classifier_is_accurate_on_held_out_texts(spark):
    def generate_mention(rng: random.Random) -> tuple[str, str | None]:
        name = f"{rng.choice(['Mary', 'Hans', 'Carlos', 'Jane'])} {rng.choice(['Smith', 'Weber', 'Doe'])}"
        ssn = f"{rng.randint(201, 599)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}"
        return rng.choice(
            [
                (f"dear {name},", "person"),
                (f"with {name}", "person"),
                (f"ssn: {ssn}", "national_id"),
                (
                    f"call ({rng.randint(201, 989)}) 555-01{rng.randint(10, 99)}",
                    "local_phone",
                ),
                ("account GB82 WEST 1234 5698 7654 32", "iban"),
                (f"lives at {rng.randint(1, 999)} Maple Street", "address"),
                (
                    f"the {rng.choice(['General Public License', 'Green Valley', 'Open Data Foundation'])}",
                    None,
                ),
                (f"order 000-{ssn[4:]}", None),
                (f"serial {rng.randint(100, 199)}-100-2000", None),
                ("model XQ12 ABCD EFGH 1234", None),
            ]
        )

    rng = random.Random(0)
    mentions = [generate_mention(rng) for _ in range(900)]
    rows = [
        (n, f"{generate_prose(n, 9).lower()} {text} {generate_prose(-n, 9).lower()}")
        for n, (text, _) in enumerate(mentions)
    ]
    model = train_span_model(make_dataframe(spark, rows[:600], TEXT_SCHEMA))
    predictions = index_by_id(
        find_pii(make_dataframe(spark, rows[600:], TEXT_SCHEMA), model),
        lambda row: [span["kind"] for span in row["pii"]],
    )
    outcomes = Counter(
        kinds == [mentions[n][1]] if mentions[n][1] else not kinds
        for n, kinds in predictions.items()
    )
    assert outcomes[True] >= 0.98 * len(predictions)
    assert model.reliabilities("national_id")["format"] > 0.95


@pytest.mark.parametrize("corpus", ["samples", "letters"])
def test_context_cues_detect_names_missing_from_gazetteer(spark, sample_dir, corpus):
    names = [
        "Wei Zhang",
        "Priya Patel",
        "Oliver Hughes",
        "Ngozi Okonkwo",
        "Siobhán O'Connor",
        "Min-jun Seo",
    ]
    names += [
        "Femke van der Veen",
        "Tariq K. McAllister",
        "Łucja Wiśniewska",
        "Yuki Tanaka-Reyes",
    ]
    cues = [
        "Dear {},",
        "Patient name: {}",
        "Mr {}",
        "Dr. {}.",
        "signed by {}",
        "my name is {}",
        "Regards,\n{}",
    ]
    cue_cases = [
        (cue.format(name), cue.format("[PERSON]")) for cue in cues for name in names
    ]
    negatives = [
        "Dear Valued Customer,",
        "Contact Technical Support",
        "name: Quality Management",
        "in Green Valley",
    ]
    negatives += [
        "the name of Blue Ridge",
        "Hello World Again",
        "author: Open Data Foundation",
        "Red Mountain. Old Town",
    ]
    cases = [
        *cue_cases,
        *zip(negatives, negatives),
        ("with Mary Smith", "with [PERSON]"),
        ("dear Hans Weber", "dear [PERSON]"),
    ]
    docs = make_dataframe(
        spark,
        [(n, f"some words {text} and more") for n, (text, _) in enumerate(cases)],
        TEXT_SCHEMA,
    )

    letters_df = docs.where(col("doc_id") % 2 == 0).union(
        docs.where(col("doc_id") >= len(cue_cases))
    )
    letters_df = letters_df.select("text", explode(sequence(lit(1), lit(200))))
    model = train_span_model(
        letters_df
        if corpus == "letters"
        else read_table(spark, sample_dir, "documents")
    )
    actual = index_by_id(redact_pii(docs, model), lambda row: row["text"])
    assert actual == {
        n: f"some words {text} and more" for n, (_, text) in enumerate(cases)
    }


def test_redaction(spark, untrained):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "😀 a@b.org\ufeff and 10.1.2.3.": "😀 [EMAIL]\ufeff and [IP].",
        "x1.2.3.4@b.org, +1 (202) 555-0143": "[EMAIL], [PHONE]",
        "4111 1111 1111 1111 but not 4111111111111112": "[CARD] but not 4111111111111112",
        "+1 (202) 555-0143 4111111111111111 10.1.2.3": "[GROUPED_PHONE] [GROUPED_CARD] [IP]",
        "é a@b.org" * 20_000: "é [EMAIL]" * 20_000,
        **{
            text: text
            for text in (
                "1" * 300_000,
                "1 " * 150_000,
                "a" * 300_000 + "@",
                "+1" + " " * 300_000,
            )
        },
        "a@b" + ".c" * 150_000: "[EMAIL]",
    }
    rows = [*enumerate(cases), (3, list(cases)[3]), (None, "a@b.org")]
    redacted_df = redact_pii(
        make_dataframe(spark, rows, TEXT_SCHEMA).withColumn("pii", lit(7)), untrained
    )
    expected = [(doc_id, cases.get(text, "[EMAIL]"), 7) for doc_id, text in rows]
    assert list(map(tuple, redacted_df.collect())) == expected


def test_empty_table(spark, untrained):
    assert find_pii(make_dataframe(spark, [], TEXT_SCHEMA), untrained).isEmpty()
