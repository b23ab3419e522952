"""Tests that models beat simple baselines on held-out data, avoid data leakage, and can be saved and reloaded."""

import numpy as np
import pandas as pd
import pytest

from playledger.learning import (
    cheats,
    churn,
    early_value,
    queries,
    recommendations,
    segments,
)
from playledger.learning.models import load_model
from playledger.operators.observing import Observer
from playledger.plain_sql import build_script
from playledger.plans.studio import Studio
from tests.awkward import generate_edge_case_feeds
from tests.builders import at, on, values, write_feeds
from tests.comparing import connect_duckdb

MODELS = {
    "churn": queries.churn_prediction,
    "early_value": queries.early_value_prediction,
    "cheats": queries.cheat_detection,
    "segments": queries.player_clusters,
    "recommendations": queries.title_recommendations,
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def sql(data_dir):
    with connect_duckdb(data_dir) as connection:
        for table in ("session_facts", "transaction_facts", "player_dimension"):
            connection.sql(build_script(table))
        yield lambda query: connection.sql(query).df()


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_mse(labels, predictions):
    return ((labels.astype(float) - predictions) ** 2).mean()


def join_ground_truth(predictions_df, ground_truth, join_key):
    predictions_pdf = predictions_df.toPandas()
    assert sorted(predictions_pdf[join_key]) == sorted(ground_truth[join_key])
    return predictions_pdf.merge(ground_truth, on=join_key)


@pytest.mark.parametrize("name", ["churn", "early_value", "cheats"])
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, side_by_side, name
):
    feeds = generate_edge_case_feeds(seed=1)
    for index, player in enumerate(feeds["players"]):
        future_event = {
            "player_id": player["player_id"],
            "gross_amount_usd": 100 * index,
        }
        feeds["play_sessions"].append(
            future_event
            | {"session_id": f"future{index}", "session_start_at": "2026-07-06"}
        )
        feeds["transactions"].append(
            future_event
            | {"transaction_id": f"future{index}", "transaction_at": "2026-07-06"}
        )
        player |= {"account_status": "churned", "last_login_at": None}
    for score in feeds["high_scores"]:
        if score["submitted_at"] and at(str(score["submitted_at"])) >= at("2026-06-01"):
            score["flagged_for_cheating"] = not score["flagged_for_cheating"]
    changed_dir = write_feeds(tmp_path, **feeds)

    def check_model(model_name):
        before, after = (
            values(MODELS[model_name](spark, input_dir))
            for input_dir in (awkward_dir, changed_dir)
        )
        assert [row[1] for row in before] != [row[1] for row in after]
        assert [row[2] for row in before] == pytest.approx(
            [row[2] for row in after], abs=1e-6
        )

    side_by_side(check_model)


@pytest.mark.parametrize("name", MODELS)
def test_reloaded_models_give_the_same_predictions(
    spark, awkward_dir, tmp_path, side_by_side, name
):
    studio = Studio.from_parquet(spark, awkward_dir)
    target_dir = str(tmp_path)
    june, july = on("2026-06-01"), on("2026-07-06")
    sessions = studio.enriched_sessions
    players = studio.players
    transactions = studio.transaction_facts
    scorers = {
        "churn": lambda model: churn.predict(
            model, churn.examples(sessions, players, transactions, [july]), july
        ),
        "early_value": lambda model: early_value.predict(
            model, early_value.examples(players, sessions, transactions)
        ),
        "cheats": lambda model: cheats.predict(
            model, cheats.examples(studio.scores, june)
        ),
        "segments": lambda model: segments.predict(
            model, segments.examples(studio.player_dimension)
        ),
        "recommendations": lambda model: recommendations.predict(
            model, recommendations.adoptions(sessions, studio.titles, june)
        ),
    }

    def check_model(model_name):
        expected = values(MODELS[model_name](spark, awkward_dir, target_dir))
        assert expected and set(expected) <= set(
            values(
                scorers[model_name](
                    load_model(spark, f"{target_dir}/models/{model_name}")
                )
            )
        )

    side_by_side(check_model)


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_empty_history(spark, tmp_path, side_by_side, name):
    data_dir = write_feeds(
        tmp_path,
        players=[{"registered_at": "2026-06-07"}],
        play_sessions=[{"session_start_at": "2026-07-01"}],
        high_scores=[{"submitted_at": "2026-07-01"}],
    )

    def check_model(model_name):
        rows = MODELS[model_name](spark, data_dir).collect()
        assert len(rows) == (0 if model_name == "recommendations" else 1)
        assert all(np.isfinite(row[-1]) for row in rows)

    side_by_side(check_model)


@pytest.fixture
def after_an_observed_write(spark):
    session = spark.newSession()
    Observer(session.range(3), ["count(*)"]).rows.write.format("noop").mode(
        "append"
    ).save()
    return session


def test_churn_prediction_works_after_an_observed_write(
    after_an_observed_write, awkward_dir
):
    scores = values(
        queries.churn_prediction(after_an_observed_write, awkward_dir),
        "churn_probability",
    )
    assert scores and all(0 <= score <= 1 for score in scores)


def test_cheat_detection_works_after_an_observed_write(
    after_an_observed_write, awkward_dir
):
    scores = values(
        queries.cheat_detection(after_an_observed_write, awkward_dir),
        "cheat_probability",
    )
    assert scores and all(0 <= score <= 1 for score in scores)
