"""Toxicity and quality classifier tests: held-out accuracy, reference parity and edge cases. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from graphwake.llm import queries
from graphwake.llm.quality import (
    dual_coordinate_descent,
    extract_ngram_sets,
    score_quality,
    train_quality,
)
from graphwake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm import plain_classifiers
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset, make_df, collect_rows

EXAMPLE_SCHEMA = "text string, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "...",
    "Ba",
    "do do do do do",
    "ZORP, quaxle!! vr\xdcmst?",
    "x" * 100,
]


def toxic_or_not(rng: random.Random, count: int) -> list[tuple[str, int]]:
    texts = [random_text(rng, rng.randrange(20, 300)) for _ in range(count)]
    return [
        (
            (mutate_text(rng, text, 1 + len(text) // 300, TOXIC_WORDS), 1)
            if rng.random() < 0.25
            else (text, 0)
        )
        for text in texts
    ]


def good_or_not(rng: random.Random, count: int) -> list[tuple[str, int]]:
    corruptions = [
        " | ".join,
        "### ".join,
        lambda tokens: " ".join(word for word in tokens for _ in range(6)),
    ]
    token_lists = [words(rng, rng.randrange(20, 200)) for _ in range(count)]
    return [
        (
            (rng.choice(corruptions)(tokens), 0)
            if rng.random() < 0.3
            else (" ".join(tokens) + ".", 1)
        )
        for tokens in token_lists
    ]


CLASSIFIERS = {
    "toxicity": (toxic_or_not, train_toxicity, score_toxicity),
    "quality": (good_or_not, train_quality, score_quality),
}


@pytest.fixture(scope="module")
def models(spark):
    edge_cases = [(None, 0), ("", 0), ("unlabelled", None), ("mislabelled", 5)]
    return {
        name: train(
            make_df(
                spark, make_examples(random.Random(0), 500) + edge_cases, EXAMPLE_SCHEMA
            ).repartition(3)
        )
        for name, (make_examples, train, _) in CLASSIFIERS.items()
    }


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_held_out_accuracy(models, name):
    texts, labels = zip(*CLASSIFIERS[name][0](random.Random(1), 400))
    assert ((models[name].scores(pa.array(texts)) >= 0.5) == labels).mean() >= 0.98


def test_toxicity_scores_match_reference(models):
    texts = EDGE_CASE_TEXTS + [text for text, _ in toxic_or_not(random.Random(8), 40)]
    expected = [
        plain_classifiers.toxicity_score(models["toxicity"], text) for text in texts
    ]
    assert min(expected) < 0.5 < max(expected)
    assert models["toxicity"].scores(pa.array(texts)).tolist() == pytest.approx(
        expected
    )


def test_quality_ratios_and_scores_match_reference(models):
    model = models["quality"]
    ratios = plain_classifiers.log_count_ratios(good_or_not(random.Random(0), 500))
    fitted_ratios = dict(
        zip(model.hyperplane.features.tolist(), model.hyperplane.ratios.tolist())
    )
    assert fitted_ratios == pytest.approx(ratios, abs=1e-5)
    texts = EDGE_CASE_TEXTS + [text for text, _ in good_or_not(random.Random(8), 40)]
    expected = [plain_classifiers.quality_score(model, ratios, text) for text in texts]
    assert min(expected) < 0.5 < max(expected)
    assert model.scores(pa.array(texts)).tolist() == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(spark, models, name):
    score_fn = CLASSIFIERS[name][2]
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n",
        "ba do",
        "ba do",
        "x" * 700_000,
        random_text(rng, 200_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 2, 3, 4, 4, None, 6]), "score", "label"
    )
    scored_rows = collect_rows(score_fn(docs_df, models[name]))
    expected = {
        text: models[name].scores(pa.array([text], pa.string()))[0] for text in texts
    }
    assert Counter((row.text, row.label) for row in scored_rows) == Counter(
        (text, "label") for text in texts
    )
    assert all(
        0 <= row.score <= 1 and row.score == pytest.approx(expected[row.text])
        for row in scored_rows
    )
    assert expected[None] == expected[""] == expected[" \n"]
    assert score_fn(docs_df.limit(0), models[name]).count() == 0


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_unicode_quotes_and_spaces_score_same_as_ascii(models, name):
    token_lists = [
        text.split() for text, _ in CLASSIFIERS[name][0](random.Random(7), 50)
    ]
    ascii_quoted = [" ".join(f'"{word}"' for word in tokens) for tokens in token_lists]
    unicode_quoted = [
        "\N{NO-BREAK SPACE}".join(f"\u201c{word}\u201d" for word in tokens)
        for tokens in token_lists
    ]
    assert (
        models[name].scores(pa.array(unicode_quoted)).tolist()
        == models[name].scores(pa.array(ascii_quoted)).tolist()
    )


def test_words_split_on_punctuation_and_symbols_but_not_letters(models):
    separators = [
        "\N{EM DASH}",
        "\N{HORIZONTAL ELLIPSIS}",
        "\U0001f600",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}",
    ]
    *scores, space_score = models["toxicity"].scores(
        pa.array([sep.join(TOXIC_WORDS) for sep in [*separators, " "]])
    )
    assert scores == [space_score] * len(separators)
    assert (
        space_score > 0.5 > models["toxicity"].scores(pa.array(["\xe4zorp\u044f"]))[0]
    )


def test_uses_trained_dictionary_and_detects_toxicity_at_end_of_long_text(
    spark, models
):
    model, rng = models["toxicity"], random.Random(3)
    assert zstandard.ZstdCompressionDict(
        model.dictionaries.toxic
    ).dict_id(), "it should come from the trainer"
    clean_text = random_text(rng, 20_000)
    texts = [
        clean_text,
        f"{clean_text} {mutate_text(rng, random_text(rng, 5000), 300, TOXIC_WORDS).upper()}",
        None,
        "",
    ]
    assert row_multiset(
        drop_toxic(documents(spark, texts), model).select("doc_id")
    ) == Counter([(0,), (2,), (3,)])


def test_toxic_near_duplicates_do_not_make_neutral_words_toxic(spark):
    rng = random.Random(4)
    names = [f"name{i}" for i in range(60)]
    toxic_text = " ".join([*names, *TOXIC_WORDS, *words(rng, 100)])
    examples = toxic_or_not(rng, 400) + [
        (mutate_text(rng, toxic_text, 1), 1) for _ in range(100)
    ]
    scores = train_toxicity(make_df(spark, examples, EXAMPLE_SCHEMA)).scores(
        pa.array([" ".join(names), " ".join(TOXIC_WORDS)])
    )
    assert scores[0] < 0.5 < scores[1]


def test_unseen_toxic_word_form_is_detected_by_stem(spark):
    rng = random.Random(6)

    def make_toxic_text(suffix: int) -> str:
        return mutate_text(rng, random_text(rng, 80), 2, [f"grobnik{suffix}"])

    examples = [(make_toxic_text(suffix), 1) for suffix in range(60)] + [
        (random_text(rng, 80), 0) for _ in range(240)
    ]
    scores = train_toxicity(make_df(spark, examples, EXAMPLE_SCHEMA)).scores(
        pa.array([random_text(rng, 80), make_toxic_text(1000)])
    )
    assert scores[0] < 0.5 < scores[1]


@pytest.mark.parametrize(
    ("name", "without_examples"), [("toxicity", 0), ("quality", 1)]
)
def test_single_class_or_empty_training_set(spark, name, without_examples):
    rng = random.Random(5)
    train = CLASSIFIERS[name][1]
    for count, label, expected in (
        (0, 0, without_examples),
        (20, 0, 0),
        (20, 1, 1),
        (1, 1, 1),
    ):
        model = train(
            make_df(
                spark,
                [(random_text(rng, 50), label) for _ in range(count)],
                EXAMPLE_SCHEMA,
            )
        )
        assert (model.scores(pa.array([random_text(rng, 50), ""])) >= 0.5).tolist() == [
            expected
        ] * 2


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["ba do, do fi!", "", "gu", "do do do do do"]
    batch_ngrams, sizes = extract_ngram_sets(pa.array(texts))
    per_text_ngrams = [
        extract_ngram_sets(pa.array([text]))[0].tolist() for text in texts
    ]
    assert (batch_ngrams.tolist(), sizes.tolist()) == (
        sum(per_text_ngrams, []),
        [10, 0, 1, 4],
    )


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((80, 2))
    signs = np.where(points @ [1, -2] + 0.5 + rng.standard_normal(80) > 0, 1, -1)

    def objective(hyperplanes: np.ndarray) -> np.ndarray:
        losses = np.maximum(
            0, 1 - signs * (hyperplanes[:, :2] @ points.T + hyperplanes[:, 2:])
        )
        return (hyperplanes**2).sum(axis=1) / 2 + 0.5 * losses.sum(axis=1)

    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], signs, 2, cost=0.5
    )
    grid = np.mgrid[-3:3:61j, -3:3:61j, -3:3:61j].reshape(3, -1).T
    assert objective(np.array([[*weights, bias]]))[0] <= 1.01 * objective(grid).min()


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_jobs_are_accurate_without_leaking_held_out_labels(
    spark, medium_dir, tmp_path, job, label, folds, fold
):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    is_held_out = F.expr(f"crc32(string(doc_id)) % {folds} = {fold}")
    flipped_df = labels_df.withColumn(
        label, F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_table(spark, medium_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    scores_df = job(spark, medium_dir)
    assert row_multiset(scores_df) == row_multiset(job(spark, str(tmp_path)))
    assert scores_df.filter(F.col("held_out") != is_held_out).isEmpty()
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        >= 0.95
    )
