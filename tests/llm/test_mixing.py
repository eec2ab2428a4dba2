import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from closecast.llm import jobs
from closecast.llm.mixing import Curriculum
from tests.llm.corpus import assert_native_plan, index_by_id, make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def allocate_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, total = {}, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        words_per_weight = (total - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: 2 * sizes[source]
            for source in unallocated
            if words_per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: words_per_weight * weights[source] for source in unallocated
        }
    return targets


def max_relative_target_error(report_by_id: dict, documents: list[dict]) -> float:
    """Validate the sizes, targets and sampled word counts, then return the largest relative error from a target."""
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    truncated_counts = Counter()
    for row in documents:
        sizes[row["source"]] += count_words(row["text"])
        sampled_words[row["source"]] += report_by_id[row["doc_id"]]["taken"]
        max_doc_sizes[row["source"]] = max(
            max_doc_sizes[row["source"]], count_words(row["text"])
        )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
    )
    for row in documents:
        report_row = report_by_id[row["doc_id"]]
        size = count_words(row["text"])
        assert (report_row["size"], report_row["source_size"]) == (
            size,
            sizes[row["source"]],
        )
        assert report_row["target"] == pytest.approx(targets[row["source"]], rel=1e-12)
        assert 0 <= report_row["taken"] <= 2 * size
        truncated_counts[row["source"]] += report_row["taken"] not in (
            0,
            size,
            2 * size,
        )
    assert max(truncated_counts.values()) <= 1
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(targets[source] / 100, 0.5)
        for source in sizes
    )
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
    return max(
        abs(sampled_words[source] / target - 1)
        for source, target in targets.items()
        if target
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_meets_targets_on_sample_data(spark, sample_dir, scale):
    data_dir = Path(sample_dir).with_name(scale)
    report_df = jobs.curriculum_mix(spark, str(data_dir))
    assert_native_plan(report_df)
    assert (
        max_relative_target_error(
            index_by_id(report_df),
            pq.read_table(data_dir / "documents.parquet").to_pylist(),
        )
        <= 0.01
    )


def test_truncates_text_only_to_meet_tolerance(spark):
    docs_df = make_dataframe(spark, [(1, "a", " x\ty  é z ")], DOCUMENT_SCHEMA)
    schedules_df = make_dataframe(spark, [("a", [1.0])], SCHEDULE_SCHEMA)
    for tolerance, second_epoch_text in [(0.01, " x\ty  é"), (0.2, " x\ty  é z ")]:
        curriculum = Curriculum(
            docs_df, schedules_df, budget=1.75, max_epochs=2, tolerance=tolerance
        )
        assert [row.text for row in curriculum.rows().collect()] == [
            " x\ty  é z ",
            second_epoch_text,
        ]


def test_handles_edge_case_sources_and_texts_deterministically(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["", "Z", "é", "\uffee", "😀", None]
    rows = [
        (n, rng.choice(sources), "w w\x0b" * rng.randint(0, 30)) for n in range(400)
    ]
    rows += [(400, "wordless", None), (401, "hot", None), (402, "long", "w " * 200_000)]
    docs_df = make_dataframe(spark, rows, DOCUMENT_SCHEMA)
    report_by_id = index_by_id(jobs.build_curriculum(docs_df).report())
    max_relative_target_error(report_by_id, docs_df.toArrow().to_pylist())
    assert (
        index_by_id(
            jobs.build_curriculum(
                make_dataframe(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(5)
            ).report()
        )
        == report_by_id
    )


def test_sorted_mix_follows_schedules_at_every_position(spark):
    schedules = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 2.0],
        None: [1.0],
        "never": [None, -1.0],
    }
    sources = [*schedules, "unscheduled"]
    docs_df = make_dataframe(
        spark,
        [(n, sources[n % 5], "w " * (1 + n % 7)) for n in range(3000)],
        DOCUMENT_SCHEMA,
    )
    docs_df = docs_df.withColumns({"position": lit("replaced"), "unit": lit("kept")})
    mix = (
        Curriculum(
            docs_df,
            make_dataframe(spark, schedules.items(), SCHEDULE_SCHEMA),
            budget=0.9,
            max_epochs=2,
        )
        .documents()
        .collect()
    )

    assert [row.position for row in mix] == sorted(row.position for row in mix)
    assert {(row.source, row.epoch, row.unit) for row in mix} == {
        (source, epoch, "kept")
        for source in ("early", "late", None)
        for epoch in (0, 1)
    }
    target = 0.3 * sum(1 + n % 7 for n in range(3000))
    cumulative_words = defaultdict(int)
    for row in mix:
        positions = np.linspace(0, row.position, 400)
        weights = schedules[row.source]
        cumulative_weight = np.trapezoid(
            np.interp(positions, np.linspace(0, 1, len(weights)), weights), positions
        )
        assert cumulative_weight * target == pytest.approx(
            cumulative_words[row.source] + count_words(row.text) / 2, abs=0.01
        )
        cumulative_words[row.source] += count_words(row.text)


def test_keeps_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (1, "a", "z"), (None, "a", "v")]
    curriculum = Curriculum(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA),
        make_dataframe(spark, [("a", [1.0])], SCHEDULE_SCHEMA),
        budget=9,
        max_epochs=2,
    )
    assert Counter(map(tuple, curriculum.rows().collect())) == Counter(rows * 2)


def test_empty_table(spark):
    assert (
        jobs.build_curriculum(make_dataframe(spark, [], DOCUMENT_SCHEMA))
        .report()
        .isEmpty()
    )
