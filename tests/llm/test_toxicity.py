"""Tests for toxicity features and scoring. The abusive texts in this module are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from letterlake.llm import jobs
from letterlake.llm.toxicity.features import Lexicon, measure
from letterlake.llm.toxicity.model import ToxicityModel, fit_toxicity
from letterlake.operators.bounded import create_small_frame
from tests.helpers import pairwise_auc, get_query_plan, collect_sorted
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    column,
    make_documents,
    prose,
    read_rows,
    with_conflicting_columns,
    write_tables,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
UNLISTED_INSULTS = ["zorblat", "grimwick", "fenk"]


def abusive(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    clean_words = prose(seed, words).split(" ")
    return " ".join(
        rng.choice(UNLISTED_INSULTS) if i % 20 == 7 else word
        for i, word in enumerate(clean_words)
    )


def compute_features(*texts: str) -> dict[str, list[float]]:
    lexicon = Lexicon(pa.array(["fenk", "zorbl-"]), np.array([[0.9, 0.6]]))
    features = measure(pa.array(texts), lexicon, np.zeros(len(texts), int))
    return {name: values.tolist() for name, values in features.items()}


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [abusive(i) if i % 4 == 0 else prose(i) for i in range(300)]
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    labels += [(4, 1), (5, None), (6, 7), (None, 1), (300, 0)]
    df = with_conflicting_columns(
        make_documents(spark, [*texts, None]), "toxic", "fold", "content"
    )
    return fit_toxicity(df.union(df), create_small_frame(spark, labels, LABELS_SCHEMA))


def test_features_match_hand_computed_values():
    features = compute_features(
        "You are an idiot",
        "idiot",
        "you",
        "ID1OT!! s.t.u.p.i.d 2024 fine",
        "Fenk, zorblats",
        " ",
    )
    assert features["insult_density"] == [0.25, 1, 0, 0.5, 0, 0]
    assert features["second_person_proximity"] == pytest.approx(
        [1 / 3 / 4, 0, 0, 0, 0, 0]
    )
    assert (
        features["obfuscation_rate"]
        == features["obfuscated_hostile_rate"]
        == [0, 0, 0, 0.5, 0, 0]
    )
    assert features["capital_rate"][0] == 1 / 13
    assert (features["shouted_word_rate"][3], features["exclamation_rate"][3]) == (
        0.25,
        0.5,
    )
    assert [features[f"strongest_{rank}"][4] for rank in (1, 2, 3)] == [0.9, 0.6, 0]
    assert (
        {values[-1] for values in features.values()}
        == {values[0] for values in compute_features("").values()}
        == {0}
    )


def test_learns_unlisted_insults_from_labels(spark, model):
    unseen_texts = [
        *map(abusive, range(1_000, 1_020)),
        *map(prose, range(1_000, 1_020)),
    ]
    assert (
        column(model.score(make_documents(spark, unseen_texts)), "predicted")
        == [1] * 20 + [0] * 20
    )
    assert set(UNLISTED_INSULTS) <= set(model.lexicon.terms.to_pylist())


def test_detects_obfuscated_insults_and_abuse_at_end_of_long_text(spark, model):
    obfuscated = (
        abusive(1)
        .replace("zorblat", "z0rbl@t")
        .replace("grimwick", "GR1MWICK!")
        .replace("fenk", "f.e.n.k")
    )
    texts = [obfuscated, prose(2, 50_000), prose(2, 50_000) + abusive(3, 150_000)]
    assert column(model.score(make_documents(spark, texts)), "predicted") == [1, 0, 1]


def test_score_handles_edge_cases_duplicates_empty_input_and_conflicting_columns(
    spark, model
):
    scored_df = model.score(
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_TEXTS * 2),
            "Score",
            "prediction",
            "rawPrediction",
        )
    )
    assert_conflicting_columns_preserved(scored_df)
    scores = column(scored_df, "score")
    assert scores == scores[: len(EDGE_CASE_TEXTS)] * 2
    assert all(0 <= score < 0.5 for score in scores)
    assert model.score(make_documents(spark, [])).collect() == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    df = make_documents(spark, [abusive(1), prose(1), "fenk"])
    assert collect_sorted(
        ToxicityModel.load(spark, str(tmp_path / "model")).score(df)
    ) == collect_sorted(model.score(df))


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.0), ([(0, 0), (2, 0)], 0.0), ([(0, 0), (1, 1), (2, 1)], 1.0)],
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    df = make_documents(spark, ["a tie", "a tie", "another"])
    assert (
        column(
            fit_toxicity(df, create_small_frame(spark, labels, LABELS_SCHEMA)).score(
                df
            ),
            "score",
        )
        == [score] * 3
    )


def test_max_examples_limits_training_sample(spark):
    labels_df = create_small_frame(
        spark, [(i, i % 2) for i in range(100)], LABELS_SCHEMA
    )
    assert fit_toxicity(
        make_documents(spark, [*map(prose, range(100))]), labels_df, max_examples=1
    ).toxic_share in (0, 1)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        {"doc_id": n, "text": prose(n), "toxic": int(zlib.crc32(b"%d" % n) % 5 == 0)}
        for n in range(60)
    ]
    scores_df = jobs.toxicity_scores(
        spark, write_tables(tmp_path, documents=rows, labels=rows)
    )
    assert collect_sorted(scores_df) == [
        (row["doc_id"], bool(row["toxic"]), 0.0, 0) for row in rows
    ]


def test_held_out_accuracy_and_calibration(spark, shared_tables):
    scores_df = jobs.toxicity_scores(spark, shared_tables)
    assert "Exchange" not in get_query_plan(scores_df)
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(shared_tables, "labels")
    }
    rows = [
        (label_by_id[r.doc_id], r.score, r.predicted)
        for r in scores_df.collect()
        if r.held_out and r.doc_id in label_by_id
    ]
    labels, probabilities, predicted = np.array(rows).T
    assert pairwise_auc(labels, probabilities) > 0.85
    assert (predicted == labels).mean() > 0.93
    assert ((probabilities - labels) ** 2).mean() < labels.var() / 2
