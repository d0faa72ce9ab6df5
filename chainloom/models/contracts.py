"""Classify addresses as contracts or wallets based on their transfer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.models.scoring import compute_roc_auc, train, with_score, write_report
from chainloom.tokens.activity import PROFILE_COUNT_COLUMNS
from chainloom.workspace import stage

# Addresses are hashes, so splitting on the last byte gives a deterministic 20% test set.
_TEST_SPLIT_MODULUS = 5


def score_contracts(
    profiles: DataFrame, owner_labels: DataFrame, model_dir: str
) -> DataFrame:
    """Return each profiled `address` with its `split`, nullable `is_contract` label and `score`.

    The model is fitted on the `train` split only. It is saved in `model_dir` with a report that
    compares its `test` AUC to a baseline ranking addresses by their share of incoming transfers.
    """
    labels = owner_labels.groupBy("address").agg(
        F.bool_or(F.isnotnull("contract_name")).alias("is_contract")
    )
    last_byte = F.conv(F.hex(F.substring("address", -1, 1)), 16, 10).cast("int")
    split = (
        F.when(F.isnull("is_contract"), "unlabelled")
        .when(last_byte % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    transfer_count = F.col("sent") + F.col("received")
    features = {
        **{f"log_{name}": F.log1p(name) for name in PROFILE_COUNT_COLUMNS},
        "incoming_share": F.col("received") / transfer_count,
        "counterparty_share": F.col("counterparties") / transfer_count,
    }
    labelled = profiles.join(labels, "address", "left")
    addresses = stage(labelled.withColumns({"split": split, **features})).rows
    train(
        addresses.filter(F.col("split") == "train"),
        list(features),
        "is_contract",
        model_dir,
    )
    scored = with_score(addresses, model_dir)
    test_df = scored.filter(F.col("split") == "test")
    metrics = {
        "auc": compute_roc_auc(test_df, "score", "is_contract"),
        "baseline_auc": compute_roc_auc(test_df, "incoming_share", "is_contract"),
    }
    write_report(profiles.sparkSession, model_dir, metrics)
    return scored.select("address", "split", "is_contract", "score")
