"""Tests that phrase ranking stays exact when candidates are pruned before the shuffle. All comments are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from moodmill.operators import frequencies, layout
from moodmill.sources import folders
from moodmill.sources.tables import SCHEMAS

EDGE_CASE_COMMENTS = [
    (1, "Good film, the good film; a GOOD film!", "positive"),
    (1, "Good film, the good film; a GOOD film!", "positive"),
    (None, "no id no id", None),
    (2, None, "neutral"),
    (3, "", "neutral"),
    (4, "the the the", "neutral"),
    (5, "alone", "neutral"),
    (6, "Über 東京 x_1\nüber 東京", "negative"),
]


def generate_random_comments(num_comments, words, repeats):
    """Generate comments of twenty random words, plus three fixed phrases that each appear `repeats` times."""
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(words)}" for _ in range(20))
        for _ in range(num_comments)
    ]
    texts += ["love this song", "who is here", "best video ever"] * repeats
    return [(i, text, "neutral") for i, text in enumerate(texts)]


def rank_phrases_with_spark(spark, records, top_n):
    comments_df = layout.create_local_df(
        spark, records, SCHEMAS["raw_comments"]
    ).coalesce(4)
    stop_words_df = layout.create_local_df(
        spark, [("the", "phrases"), ("no", "cleaning")], SCHEMAS["stop_words"]
    )
    ranked_df = frequencies.top_phrases(comments_df, stop_words_df, top_n)
    assert (
        ranked_df.schema.simpleString()
        == "struct<ngram_size:int,phrase:string,occurrences:bigint,phrase_rank:int>"
    )
    return sorted(map(tuple, ranked_df.collect()))


def rank_phrases_brute_force(records, top_n):
    texts = [
        [word for word in re.findall(r"\w{2,}", (text or "").lower()) if word != "the"]
        for _, text, _ in records
    ]
    rows = []
    for size in (2, 3):
        counts = Counter(
            " ".join(words[i : i + size])
            for words in texts
            for i in range(len(words) - size + 1)
        )
        ranked = sorted(counts, key=lambda phrase: (-counts[phrase], phrase))
        rows += [
            (size, phrase, counts[phrase], rank)
            for rank, phrase in enumerate(ranked, 1)
            if rank <= top_n
        ]
    return sorted(rows)


def get_shuffle_records_written(spark):
    """Return the cumulative number of shuffle records written by the local session."""
    context = spark.sparkContext._jsc.sc()
    metrics_source = context.env().metricsSystem().getSourcesByName("executor").head()
    return metrics_source.metricRegistry().counter("shuffleRecordsWritten").getCount()


@pytest.mark.parametrize("count", [-1, 0, 2, 25, 10**9])
def test_edge_case_comments(spark, count):
    assert rank_phrases_with_spark(
        spark, EDGE_CASE_COMMENTS, count
    ) == rank_phrases_brute_force(EDGE_CASE_COMMENTS, count)


@pytest.mark.parametrize(
    "texts", [[], [None, "", "the end"], ["only pairs", "only pairs", "no triple"]]
)
def test_handles_ngram_size_with_no_phrases(spark, texts):
    records = [(1, text, "neutral") for text in texts]
    assert rank_phrases_with_spark(spark, records, 1) == rank_phrases_brute_force(
        records, 1
    )


def test_ties_are_broken_across_all_buckets(spark):
    records = [(i, f"a{i} b{i} c{i}", "neutral") for i in range(2000)]
    assert rank_phrases_with_spark(spark, records, 3) == rank_phrases_brute_force(
        records, 3
    )


@pytest.mark.parametrize("buckets", [1, 16, 128])
def test_finds_top_phrases_outside_largest_buckets(spark, monkeypatch, buckets):
    monkeypatch.setattr(frequencies, "_PHRASE_BUCKETS", buckets)
    monkeypatch.setattr(frequencies, "_BUCKETS_PER_RANK", 1)
    records = generate_random_comments(2000, words=100, repeats=10)
    assert rank_phrases_with_spark(spark, records, 5) == rank_phrases_brute_force(
        records, 5
    )


def test_rare_phrases_are_not_shuffled(spark, monkeypatch):
    # Reduce the bucket count so that phrases outnumber buckets in this small corpus.
    monkeypatch.setattr(frequencies, "_PHRASE_BUCKETS", 2**10, raising=False)
    records = generate_random_comments(4000, words=10**5, repeats=300)
    shuffled_before = get_shuffle_records_written(spark)
    assert rank_phrases_with_spark(spark, records, 3) == rank_phrases_brute_force(
        records, 3
    )
    num_rare_phrases = 4000 * (19 + 18)
    assert (
        0 < get_shuffle_records_written(spark) - shuffled_before < num_rare_phrases / 5
    )


def test_only_final_ranking_remains_in_shared_folder(spark):
    shared_dir = Path(folders.shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.glob("*"))
    rank_phrases_with_spark(spark, EDGE_CASE_COMMENTS, 2)
    (new_path,) = set(shared_dir.glob("*")) - paths_before
    assert "phrase_rank" in spark.read.parquet(str(new_path)).columns


def test_task_per_file_reads_small_files_as_separate_partitions(spark):
    num_files = 3 * spark.sparkContext.defaultParallelism
    materialized_df = layout.materialize(
        spark.range(0, 10 * num_files, numPartitions=num_files)
    )
    with layout.task_per_file(materialized_df):
        assert materialized_df.select("id").rdd.getNumPartitions() == num_files
    assert materialized_df.select("id").rdd.getNumPartitions() < num_files
