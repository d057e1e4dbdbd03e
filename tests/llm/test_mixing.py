"""Test mix targets against iterative redistribution, and quota splits against the hypergeometric distribution."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.mixing import (
    MixConfig,
    sample_hypergeometric,
    plan_source_mix,
    sample_mixed_documents,
    split_quotas,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_intact,
    generate_text,
    words_of,
)
from tests.support import get_executed_plan


def compute_capped_targets(sizes: dict) -> dict:
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sizes
            if s not in capped and rate * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, rate * weight)
                for source, weight in weights.items()
            }
        capped |= newly_capped


def test_sampled_word_counts_match_source_targets(spark, sample, sample_documents):
    sizes = Counter()
    sampled_counts = Counter()
    targets = {}
    for row in queries.source_mixing(spark, sample).collect():
        document = sample_documents[row.doc_id]
        assert (
            row.size == len(words_of(document["text"]))
            and 0 <= row.taken <= 3 * row.size
        )
        sizes[document["source"]] += row.size
        sampled_counts[document["source"]] += row.taken
        targets[document["source"]] = row.target
    assert targets == pytest.approx(compute_capped_targets(sizes))
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_blocks_are_disjoint_and_shards_balanced_regardless_of_partitioning(
    documents, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = ["hot"] * 150 + ["Z"] * 20 + ["tiny"] + [None] * 30 + ["é"] * 9
    rows = [
        (n, generate_text(n, 5 + n % 40), "en", source)
        for n, source in enumerate(sources)
    ] + [(999, "", "en", "mute")]
    config = MixConfig((1, 2, 3), n_shards=5, block_words=8)
    plan = sorted(plan_source_mix(documents(rows), config).collect())
    assert plan == sorted(
        plan_source_mix(documents(rows).repartition(5), config).collect()
    )

    sizes, blocks = Counter(), defaultdict(set)
    for row, (_, _, _, source) in zip(plan, rows, strict=True):
        sizes[source] += row.size
        words = [
            (span.epoch, span.first_word + offset)
            for span in row.spans
            for offset in range(span.n_words)
        ]
        assert len(set(words)) == len(words) == row.taken and all(
            0 <= word < row.size for _, word in words
        )
        for span in row.spans:
            blocks[span.shard].add(span.shuffle_key)
    targets = {source: row.target for row, (*_, source) in zip(plan, rows, strict=True)}
    assert targets == pytest.approx(compute_capped_targets(sizes))
    counts = [len(blocks[shard]) for shard in range(5)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(
        set().union(*blocks.values())
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (F.lit(n).cast("long") for n in (20, 7, 16))
    counts = Counter(
        k
        for (k,) in spark.range(20_000)
        .select(sample_hypergeometric(population, successes, draws, "id"))
        .collect()
    )
    expected = {
        k: 20_000 * math.comb(7, k) * math.comb(13, 16 - k) / math.comb(20, 16)
        for k in range(3, 8)
    }
    assert counts == pytest.approx(expected, abs=250)


def test_split_quotas_preserves_marginals_and_matches_random_shuffle_variance(frame):
    quotas = [60_000, 30_000, 10_000, 1, 0]
    leaves = split_quotas(
        frame("source_no int, quota long", list(enumerate(quotas))), 200, seed=1
    ).collect()
    shard_totals = Counter()
    for source_no, quota in enumerate(quotas):
        splits = sorted(
            (leaf.first, leaf["count"], leaf.shard)
            for leaf in leaves
            if leaf.source_no == source_no
        )
        assert [start for start, _, _ in splits] + [quota] == np.cumsum(
            [0, *(count for _, count, _ in splits)]
        ).tolist()
        shard_totals.update({shard: count for _, count, shard in splits})
    assert sorted(set(shard_totals.values())) == [500, 501]
    assert np.var(
        [leaf["count"] for leaf in leaves if leaf.source_no == 0]
    ) == pytest.approx(500 * 0.6 * 0.4, rel=0.3)


def test_edge_case_rows_are_sampled_intact_up_to_max_repeats(odd_documents, documents):
    rows = sample_mixed_documents(
        odd_documents,
        MixConfig({"odd": 1, None: 1}, share=5, max_repeats=2, n_shards=2),
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        [row for row in EDGE_CASE_ROWS if words_of(row[1])] * 2
    )
    assert_clashing_columns_intact(rows)
    assert sample_mixed_documents(documents([]), MixConfig((1,), n_shards=1)).isEmpty()


def test_raises_when_max_sources_exceeded(odd_documents):
    with pytest.raises(ValueError, match="sources"):
        plan_source_mix(odd_documents, MixConfig((1,), max_sources=1))


def test_documents_and_mix_plan_are_each_shuffled_once(documents, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        sample_mixed_documents(
            documents([generate_text(n, 20) for n in range(9)]),
            MixConfig((1,), n_shards=1),
        )
    )
    assert len(re.findall(r"Exchange hashpartitioning\((?:cast\()?_key#", plan)) == 2
