"""End-to-end pipeline tests on a synthetic corpus with known test cases and edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    TOXIC_WORDS,
    mutate_text,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
(
    TOXIC,
    ORIGINAL,
    COPY,
    NEAR_COPY,
    QUOTING,
    ALSO_QUOTING,
    ONLY_QUOTE,
    NULL,
    EMPTY,
    LONG,
    REPEATED,
) = range(1000, 1011)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: mutate_text(rng, random_text(rng, 100), 3 * (n % 4 == 0), TOXIC_WORDS)
        for n in range(300)
    }
    labels = [(n, int(n % 4 == 0)) for n in texts]
    original = random_text(rng, 200)
    quote = random_text(rng, 60)
    texts |= {
        TOXIC: mutate_text(rng, random_text(rng, 100), 3, TOXIC_WORDS),
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: mutate_text(rng, original, 2),
        QUOTING: f"{random_text(rng, 50)} before\n{quote} after",
        ALSO_QUOTING: f"{quote} {random_text(rng, 50)}",
        ONLY_QUOTE: quote,
        NULL: None,
        EMPTY: "",
        LONG: random_text(rng, 30_000),
        REPEATED: random_text(rng, 100),
        None: random_text(rng, 100),
    }
    languages = ["en", "de", None]
    sources = ["src0", "src10", None]
    rows = [
        (n, text, rng.choice(languages), rng.choice(sources), None)
        for n, text in texts.items()
    ]
    docs_df = make_df(
        spark, rows + [row for row in rows if row[0] == REPEATED], DOCUMENT_SCHEMA
    )
    with_conflicting_columns(
        docs_df, "score", "n_words", "rest", "epoch", "offset"
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, corpus, scratch):
    stage_dfs = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(scratch.store(stage(spark, stage_dfs[-1], corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduped, trimmed, mixed, packed = (
        Counter(collect_rows(df)) for df in stage_dfs
    )

    assert not non_toxic - raw and {row.doc_id for row in raw - non_toxic} == {
        TOXIC,
        *range(0, 300, 4),
    }
    assert not deduped - non_toxic and {row.doc_id for row in non_toxic - deduped} == {
        COPY,
        NEAR_COPY,
        REPEATED,
        None,
    }
    assert {row.doc_id for row in deduped - trimmed} == {
        QUOTING,
        ALSO_QUOTING,
        ONLY_QUOTE,
    }
    shortened = {row.doc_id: row for row in trimmed - deduped}
    assert shortened.keys() == {QUOTING, ALSO_QUOTING} and shortened[
        QUOTING
    ].text.endswith(" before\nafter")
    assert all(row.n_chars == len(row.text) for row in shortened.values())
    assert set(mixed) < set(trimmed) and set(mixed.values()) == {1, 2}
    first_pieces = Counter(row.doc_id for row in packed.elements() if row.piece == 0)
    assert first_pieces == Counter(row.doc_id for row in mixed.elements())
    assert Counter(collect_rows(corpus_pipeline.run(spark, corpus))) == packed


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES],
    ids=lambda stage: stage.__name__,
)
def test_stage_handles_empty_and_all_null_input(spark, corpus, stage):
    assert collect_rows(stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), corpus)) == []
    drops_null_rows = stage in (
        corpus_pipeline.without_near_duplicates,
        corpus_pipeline.mixed_to_target_weights,
    )
    assert len(
        collect_rows(
            stage(spark, make_df(spark, [(None,) * 5] * 2, DOCUMENT_SCHEMA), corpus)
        )
    ) == (0 if drops_null_rows else 2)
