"""Mix sources to target weights without a global shuffle, making each shard an unbiased sample of the mix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.columns import (
    bind,
    column,
    count_at_most,
    integer_divide,
    row_hash,
    make_unique_column_name,
    word_count,
)
from martwright.operators.joins import lookup_join
from martwright.operators.rows import with_offsets
from martwright.runtime import materialize, shuffle_partitions

# Beyond this many standard deviations from the mean, hypergeometric tail probabilities are negligible in double precision.
_SAMPLING_RADIUS = 10


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights; unlisted sources get weight 0. If it is a sequence, the weights are assigned
    cyclically to the sources in sorted order, nulls last. The mix contains ``share`` times the corpus word count and
    uses each source at most ``max_repeats`` times. Plans hold one entry per source, so a corpus with more than
    ``max_sources`` sources is rejected.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    n_shards: int = 16
    block_words: int = 512
    seed: int = 0
    max_sources: int = 100_000


def plan_source_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return one plan row per document with its id, ``size``, ``source_size``, ``target``, ``taken`` and ``spans``.

    Each source's documents are concatenated in a seeded order and split into blocks of words. The source's target
    determines an exact block quota. A binary tree over the shards splits the quotas by multivariate hypergeometric
    sampling, so each shard gets a disjoint range of every source's permuted blocks. A source is repeated only after
    it is exhausted, and its last block is trimmed so that its ``taken`` word count equals the rounded target.

    ``spans`` lists the sampled parts of the document: ``epoch``, ``first_word``, ``n_words``, ``shard``, and the
    ``shuffle_key`` that orders blocks within a shard.

    Null is treated as a separate source. Null and empty texts have size 0 and no spans. Every row counts as a
    document, including rows with null or duplicate ids. Other columns are ignored. Empty input returns no rows.
    """
    source = F.struct(column(source_col).cast("string").alias("name")).alias("source")
    doc_sizes = materialize(
        docs.select(
            column(id_col).alias("id"),
            source,
            word_count(column(text_col)).alias("size"),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if sources.count() > config.max_sources:
        raise ValueError(
            f"more than {config.max_sources} sources: group them, or raise max_sources"
        )
    quotas = _with_block_quotas(
        _compute_source_targets(sources, config), config.block_words
    )
    ranges = F.sort_array(F.collect_list(F.struct("first", "shard"))).alias("ranges")
    shard_ranges = (
        split_quotas(quotas, config.n_shards, config.seed)
        .groupBy("source_no")
        .agg(ranges)
    )
    plan = quotas.join(shard_ranges, "source_no", "left").select(
        *quotas.columns, "ranges.first", "ranges.shard"
    )

    doc_offsets = with_offsets(
        doc_sizes,
        "source",
        [F.xxhash64(F.lit(config.seed), "id", "size"), "id"],
        "size",
    )
    doc_spans = lookup_join(doc_offsets, materialize(plan), "source").withColumn(
        "spans", _sampled_spans(config)
    )
    n_sampled_words = F.aggregate(
        "spans.n_words", F.lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    return doc_spans.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "spans",
    )


def sample_mixed_documents(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return the full rows of ``docs``, once for each time they are sampled, with ``shard`` and ``shuffle_key`` added.

    A document is assigned to the block containing its middle word, so sources meet their targets on average rather
    than exactly. Sort each shard by ``shuffle_key`` when reading it. Edge cases are handled as in
    :func:`plan_source_mix`. Existing ``shard`` and ``shuffle_key`` columns are overwritten.
    """
    key_col = make_unique_column_name(docs, "_key")
    span_col = make_unique_column_name(docs, "_place")
    keyed = docs.withColumn(
        key_col, F.struct(column(id_col).alias("id"), row_hash(docs).alias("version"))
    )
    # Parquet reads the key back with nullable fields. An implicit cast in the join would shuffle all texts a second time.
    keyed = keyed.withColumn(
        key_col, F.col(key_col).cast(keyed.schema[key_col].dataType.toNullable())
    )
    plan = plan_source_mix(
        keyed, config, id_col=key_col, source_col=source_col, text_col=text_col
    )
    middle_word = integer_divide(F.col("size"), 2)
    middle_spans = F.filter(
        "spans",
        lambda span: (middle_word - span["first_word"]).between(0, span["n_words"] - 1),
    )
    sampled = keyed.dropDuplicates([key_col]).join(
        plan.select(key_col, F.explode(middle_spans).alias(span_col)), key_col
    )
    sharded = sampled.withColumns(
        {name: F.col(span_col)[name] for name in ("shard", "shuffle_key")}
    )
    return sharded.drop(key_col, span_col)


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute the ``quota`` of each ``source_no`` across shards so that shard totals differ by at most one.

    Returns ``shard``, ``source_no``, and the ``first`` index and ``count`` of the source's draws assigned to the
    shard. The counts have the same distribution as if all blocks were globally shuffled and split into contiguous
    ranges. Each tree node is one row, seeded by its shard range, so the nodes at each level are split in parallel.
    """
    source_range = F.struct(
        "source_no", F.lit(0).cast("long").alias("first"), F.col("quota").alias("count")
    )
    root = quotas.filter("quota > 0").agg(
        F.sort_array(F.collect_list(source_range)).alias("parts"),
        F.sum("quota").alias("all"),
    )
    nodes = root.withColumns({"low": F.lit(0), "high": F.lit(n_shards)}).filter(
        "size(parts) > 0"
    )
    for depth in range((n_shards - 1).bit_length()):
        n_partitions = min(1 << depth, shuffle_partitions(quotas.sparkSession))
        nodes = _split_nodes(nodes.repartition(n_partitions), n_shards, seed)
    return nodes.select(F.col("low").alias("shard"), F.inline("parts"))


def sample_hypergeometric(
    population: Column, n_successes: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the success count in ``n_draws`` without replacement from a ``population`` containing ``n_successes``.

    Uses the Gumbel-max trick in a single pass over the possible counts, updating the log probability incrementally.
    """
    mean = n_draws * (n_successes / population)
    radius = _SAMPLING_RADIUS * (
        F.sqrt(mean * (1 - n_successes / population) * (1 - n_draws / population)) + 2
    )
    min_count = F.greatest(
        F.lit(0), n_draws + n_successes - population, F.floor(mean - radius)
    )
    max_count = F.least(n_successes, n_draws, F.ceil(mean + radius))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, count: Column) -> Column:
        return F.struct(score.alias("score"), count.cast("long").alias("count"))

    def update_state(acc: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / 2.0**52
        pmf_ratio = (
            (n_successes - count)
            / (count + 1)
            * (n_draws - count)
            / (population - n_successes - n_draws + count + 1)
        )
        best = F.greatest(
            acc["best"],
            make_candidate(acc["log_weight"] - F.log(-F.log(uniform)), count),
        )
        return make_state(acc["log_weight"] + F.log(pmf_ratio), best)

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(float("-inf")), min_count)
    )
    return F.aggregate(F.sequence(min_count, max_count), initial_state, update_state)[
        "best"
    ]["count"]


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity to the other sources.

    Sources are exhausted in order of capacity per unit weight. Assuming a prefix of that order is exhausted gives a
    candidate rate of words per unit weight for the remaining sources. The true rate is the maximum of these.
    """
    source_name = F.col("source.name")
    source_no = F.col("source_no")
    if isinstance(config.weights, Mapping):
        weight_cases = [
            F.when(source_name.eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight = F.lit([float(weight) for weight in config.weights])[
            source_no % len(config.weights)
        ]
    numbered = sources.withColumn(
        "source_no",
        F.row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1,
    )
    capacity = F.when(
        F.col("weight") > 0, F.col("source_size") * config.max_repeats
    ).otherwise(0)
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(F.try_divide(capacity, "weight"), source_no)
    preceding_capacity = (
        F.sum(capacity).over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - capacity
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide(capacity, "weight").desc(), source_no.desc())
    )
    rate = F.try_divide(
        F.sum("source_size").over(global_window) * config.share - preceding_capacity,
        remaining_weight,
    )
    with_rates = numbered.withColumn(
        "weight", F.greatest(weight, F.lit(0.0))
    ).withColumn("rate", rate)
    target = F.least(
        capacity.cast("double"), F.max("rate").over(global_window) * F.col("weight")
    )
    return with_rates.select(
        "source", "source_no", "source_size", target.alias("target")
    )


def _with_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's rounded target (``words``), block count (``n_blocks``) and blocks to sample (``quota``)."""
    target_words = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    n_blocks = integer_divide(size + block_words - 1, block_words)
    quota = integer_divide(target_words, size) * n_blocks + integer_divide(
        target_words % size + block_words - 1, block_words
    )
    return targets.withColumns(
        {"words": target_words, "n_blocks": n_blocks, "quota": quota}
    )


def _split_nodes(nodes: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Replace each node with its non-empty children. The left child's blocks are sampled one source at a time."""
    low, high = F.col("low"), F.col("high")
    middle = F.shiftright(low + high, 1)

    def count_blocks_before(shard: Column) -> Column:
        return integer_divide(F.col("all") * shard, n_shards) - integer_divide(
            F.col("all") * low, n_shards
        )

    def make_state(
        population: Column, n_draws: Column, sampled_counts: Column
    ) -> Column:
        return F.struct(
            population.alias("pool"),
            n_draws.alias("wanted"),
            sampled_counts.alias("drawn"),
        )

    def sample_source(acc: Column, part: Column) -> Column:
        population = acc["pool"]
        n_draws = acc["wanted"]
        n_blocks = part["count"]
        count = sample_hypergeometric(
            population,
            n_blocks,
            n_draws,
            F.xxhash64(F.lit(seed), low, high, part["source_no"]),
        )
        return bind(
            count,
            lambda n_left: make_state(
                population - n_blocks,
                n_draws - n_left,
                F.array_append(acc["drawn"], n_left),
            ),
        )

    def allocate_left(part: Column, n_left: Column) -> Column:
        return part.withField("count", n_left)

    def allocate_right(part: Column, n_left: Column) -> Column:
        return part.withField("first", part["first"] + n_left).withField(
            "count", part["count"] - n_left
        )

    def make_child(start: Column, end: Column, allocate) -> Column:
        parts = F.filter(
            F.zip_with("parts", "drawn", allocate), lambda part: part["count"] > 0
        )
        return F.struct(start.alias("low"), end.alias("high"), parts.alias("parts"))

    initial_state = make_state(
        count_blocks_before(high),
        count_blocks_before(middle),
        F.array().cast("array<bigint>"),
    )
    with_counts = nodes.withColumn(
        "drawn", F.aggregate("parts", initial_state, sample_source)["drawn"]
    )
    children = F.array(
        make_child(low, middle, allocate_left), make_child(middle, high, allocate_right)
    )
    return with_counts.select("all", F.inline(children)).filter("size(parts) > 0")


def _sampled_spans(config: MixConfig) -> Column:
    """Compute the document spans that fall in sampled blocks, using its source's plan and its ``offset`` in the source."""
    block_words = config.block_words
    offset = F.col("offset")
    size = F.col("size")

    def make_span(epoch: Column, block: Column, position: Column) -> Column:
        draw_index = epoch * F.col("n_blocks") + position
        remaining_words = (
            F.col("words") - epoch * F.col("source_size") - position * block_words
        )
        start = F.greatest(offset, block * block_words)
        end = F.least(
            offset + size,
            block * block_words + F.least(F.lit(block_words), remaining_words),
        )
        return F.struct(
            epoch.alias("epoch"),
            (start - offset).alias("first_word"),
            (end - start).alias("n_words"),
            F.get(
                "shard", count_at_most(F.col("first"), draw_index, config.n_shards) - 1
            ).alias("shard"),
            F.xxhash64(F.lit(config.seed), "source_no", draw_index).alias(
                "shuffle_key"
            ),
        )

    def make_epoch_spans(epoch: Column) -> Column:
        blocks = F.sequence(
            integer_divide(offset, block_words),
            integer_divide(offset + size, block_words),
        )
        seed = F.xxhash64(F.lit(config.seed), "source_no", epoch)
        n_full_blocks = integer_divide(F.col("source_size"), block_words)
        return F.transform(
            blocks,
            lambda block: bind(
                _permute_block(block, n_full_blocks, seed),
                lambda pos: make_span(epoch, block, pos),
            ),
        )

    last_epoch = integer_divide(
        F.greatest(F.col("quota") - 1, F.lit(0)), F.col("n_blocks")
    ).cast("int")
    return F.filter(
        F.flatten(F.transform(F.sequence(F.lit(0), last_epoch), make_epoch_spans)),
        lambda s: s["n_words"] > 0,
    )


def _permute_block(block: Column, n_full_blocks: Column, seed: Column) -> Column:
    """Return a block's position in a seeded affine permutation of the full blocks. A trailing partial block stays last.

    The multiplier is a prime larger than any block count, so the two are always coprime.
    """
    product = block.cast("decimal(18, 0)") * F.lit(2**61 - 1).cast("decimal(19, 0)")
    return F.when(
        block < n_full_blocks,
        ((product % n_full_blocks).cast("long") + F.pmod(seed, n_full_blocks))
        % n_full_blocks,
    ).otherwise(block)
