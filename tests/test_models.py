"""Test models against simple baselines on held-out data and check for data leakage."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainloom.defaults import CHAIN
from chainloom.functions.utc import start_of_day
from chainloom.models import jobs
from chainloom.models.contracts import score_contracts
from chainloom.models.forecast import forecast_week
from chainloom.models.outliers import score_unusual_transfers
from chainloom.models.returning import score_returning_senders
from chainloom.models.scoring import compute_roc_auc, read_report
from chainloom.models.segments import segment_addresses
from chainloom.operators.filters import on_chain
from chainloom.sources.inputs import read_table
from chainloom.tokens.activity import PROFILE_COUNT_COLUMNS, address_profiles
from chainloom.workspace import stage
from tests.support.results import values
from tests.support.rows import START_TIME, digest, frame, transfer

CUTOFF = date(2025, 11, 17)


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return f"{sample_tables}/sf0.1"


@pytest.fixture(scope="module")
def transfers(spark, sample_tables):
    return read_table(spark, f"{sample_tables}/sf0.01", "token_transfers").where(
        on_chain(CHAIN)
    )


@pytest.fixture(scope="module")
def profiles(transfers):
    return stage(address_profiles(transfers)).rows


def test_roc_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame(
        [(1, False), (2, False), (2, True), (3, True)], "x int, y boolean"
    )
    assert compute_roc_auc(df, "x", "y") == pytest.approx(3.5 / 4)
    assert compute_roc_auc(df.where("y"), "x", "y") is None


@pytest.mark.parametrize("job", [jobs.sender_return_model, jobs.contract_classifier])
def test_classifier_auc_meets_baseline_within_tolerance(spark, data_dir, tmp_path, job):
    scores = values(job(spark, data_dir, model_dir=str(tmp_path)), "score")
    assert 0 <= scores[0] < scores[-1] <= 1
    report = read_report(spark, str(tmp_path))
    assert report["auc"] >= max(report["baseline_auc"] - 0.02, 0.6)


def test_return_scores_use_only_rows_before_cutoff(transfers, tmp_path):
    pre_cutoff_df = transfers.where(F.col("block_time") < start_of_day(CUTOFF))
    full_scores, pre_cutoff_scores = (
        dict(
            values(
                score_returning_senders(df, CUTOFF, str(tmp_path / name)),
                "sender",
                "score",
            )
        )
        for name, df in (("full", transfers), ("blind", pre_cutoff_df))
    )
    assert full_scores == pre_cutoff_scores


def test_holdout_labels_do_not_leak_into_contract_scores(
    spark, sample_tables, profiles, tmp_path
):
    labels_df = read_table(spark, f"{sample_tables}/sf0.01", "owner_labels").where(
        on_chain(CHAIN)
    )
    full_df = score_contracts(profiles, labels_df, str(tmp_path / "full"))
    non_test_labels_df = labels_df.join(
        full_df.where("split = 'test'"), "address", "left_anti"
    )
    masked_df = score_contracts(profiles, non_test_labels_df, str(tmp_path / "blind"))
    assert set(values(full_df, "split")) - set(values(masked_df, "split")) == {"test"}
    assert values(full_df, "address", "score") == values(masked_df, "address", "score")


def test_senders_are_scored_when_no_sender_has_returned(spark, tmp_path):
    transfers_df = frame(
        spark, "token_transfers", [transfer(tx, -500, sender=tx) for tx in (1, 2)]
    )
    scored_df = score_returning_senders(transfers_df, CUTOFF, str(tmp_path))
    assert values(scored_df, "returned", "score") == [(False, 0.0)] * 2


def test_segments_are_compact_deterministic_and_saved(spark, profiles, tmp_path):
    segments_df = segment_addresses(profiles, str(tmp_path / "first"))
    rerun_df = segment_addresses(profiles.repartition(5), str(tmp_path / "again"))
    assert values(segments_df) == values(rerun_df)

    pdf = (
        profiles.join(segments_df, "address")
        .orderBy(F.expr("sent + received"), "address")
        .toPandas()
    )
    points = np.log1p(pdf[list(PROFILE_COUNT_COLUMNS)].to_numpy())
    segments = pdf.segment.to_numpy()

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(points)), labels], distances.min(axis=1)

    assigned_dist, nearest_dist = compute_squared_distances(segments)
    quintile_dist, _ = compute_squared_distances(
        np.arange(len(points)) * 5 // len(points)
    )
    assert (
        np.mean(assigned_dist <= nearest_dist) >= 0.97
        and assigned_dist.sum() <= quintile_dist.sum()
    )
    saved_df = spark.read.parquet(str(tmp_path / "first" / "segments"))
    assert values(saved_df, "segment", "addresses") == list(
        enumerate(np.bincount(segments))
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, tmp_path):
    profiles_df = address_profiles(frame(spark, "token_transfers", [transfer()]))
    assert values(segment_addresses(profiles_df, str(tmp_path)), "segment") == [0, 1]


def test_forecast_outperforms_weekday_mean_baseline(spark, data_dir, tmp_path):
    forecast_df = jobs.activity_forecast(spark, data_dir, model_dir=str(tmp_path))
    report = read_report(spark, str(tmp_path))
    error = sum(values(forecast_df, F.expr("abs(forecast - actual)")))
    assert (
        error == pytest.approx(report["forecast_error"])
        and error < report["baseline_error"]
    )
    assert values(forecast_df, "forecast")[0] >= 0


def test_forecast_week_actuals_do_not_leak_into_forecast(transfers, tmp_path):
    pre_cutoff_df = transfers.where(F.col("block_time") < start_of_day(CUTOFF))
    full_df = forecast_week(transfers, CUTOFF, str(tmp_path / "full"))
    masked_df = forecast_week(pre_cutoff_df, CUTOFF, str(tmp_path / "blind"))
    assert values(full_df.drop("actual")) == values(masked_df.drop("actual"))
    assert set(values(masked_df, "actual")) == {0} != set(values(full_df, "actual"))


def test_forecast_uses_full_history(spark, tmp_path):
    recent_rows = [transfer(tx, -24 * (tx % 20)) for tx in range(200)]
    old_rows = [transfer(tx, -24 * 100) for tx in range(50)]
    full_history_df, recent_only_df = (
        forecast_week(
            frame(spark, "token_transfers", rows),
            START_TIME.date(),
            str(tmp_path / name),
        )
        for name, rows in {"all": recent_rows + old_rows, "recent": recent_rows}.items()
    )
    assert values(full_history_df, "forecast") != values(recent_only_df, "forecast")


def test_segmentation_raises_when_not_converged(profiles, tmp_path, monkeypatch):
    monkeypatch.setattr("chainloom.models.segments._MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="still moving"):
        segment_addresses(profiles, str(tmp_path))


def test_injected_outliers_score_highest(spark):
    rng = random.Random(4)

    def make_transfer(tx, hour=10, receiver=2, amount=None):
        return transfer(
            tx, 24 * tx + hour, 1, receiver, amount or rng.randint(900, 1100)
        )

    outliers = [
        make_transfer(1, amount=10**6),
        make_transfer(2, hour=3),
        make_transfer(3, receiver=9),
    ]
    null_row = transfer(
        4, token_address=None, from_address=None, to_address=None, amount_raw=None
    )
    rows = [*outliers, null_row, *map(make_transfer, range(5, 200))]
    scores = score_unusual_transfers(frame(spark, "token_transfers", rows)).toPandas()
    assert len(scores) == len(rows) and (scores.score >= 0).all()
    for tx, score_col in enumerate(
        ["amount_score", "hour_score", "counterparty_score"], start=1
    ):
        assert scores.tx_hash[scores[score_col].idxmax()] == digest(tx)
    assert set(scores.nlargest(3, "score").tx_hash) == set(map(digest, (1, 2, 3)))
