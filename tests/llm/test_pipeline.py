"""End-to-end pipeline tests on a corpus that exercises every stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_intact,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)


def write_tables(data_dir, docs, frame) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    frame("item_id long, text string", [(0, generate_text("item", 30))]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, documents, frame, tmp_path):
    bulk_rows = [
        (100 + n, generate_text(n, 200, lang), lang, "bulk")
        for n, lang in enumerate(["en", "de", "fr"] * 20)
    ]
    rare_rows = [
        (1, generate_text("clean", 100), "en", "rare"),
        (2, replace_random_words(generate_text("clean", 100), 1, 0), "en", "rare"),
        (3, f"{generate_text(3, 40)} {generate_text('item', 30)}", "en", "rare"),
        (4, "12 34 56", "en", "rare"),
        (5, generate_text("unlabelled", 100, "de"), None, "rare"),
    ]
    data_dir = write_tables(
        tmp_path,
        with_clashing_columns(documents(bulk_rows + rare_rows + EDGE_CASE_ROWS)),
        frame,
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row.doc_id for row in rows if row.source == "rare") == {1: 3, 5: 3}
    sizes = Counter(row.shard for row in rows)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row[:4] for row in rows} <= set(bulk_rows + rare_rows + EDGE_CASE_ROWS)
    assert_clashing_columns_intact(rows)


def test_drops_rare_word_benchmark_leaks_from_large_corpus(
    spark, documents, frame, tmp_path
):
    items = [" ".join(f"rare{n}x{word}" for word in range(16)) for n in range(40)]
    frame("item_id long, text string", enumerate(items)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = documents(items + ["one and the same filler " * 4_000] * 120)
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(
        row.doc_id for row in decontaminated_df.select("doc_id").collect()
    ) == list(range(40, 160))


def test_pipeline_handles_empty_corpus(spark, documents, frame, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, documents([]), frame))
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "curve_index",
        "shard",
        "slot",
    ]
    assert result.isEmpty()
