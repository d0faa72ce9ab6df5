"""Activity metrics: active senders, retention, concentration, address profiles and spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions.utc import day_bucket, week_bucket
from chainloom.operators.aggregates import fill_missing_days
from chainloom.operators.filters import all_not_null
from chainloom.operators.ordered import OrderedRows
from chainloom.operators.projections import explode_structs, build_struct

SERIES_KEY = ("blockchain", "token_address")
PROFILE_COUNT_COLUMNS = ("sent", "received", "counterparties", "tokens", "active_days")


def rolling_active_senders(
    transfers: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct senders per token and calendar day over each trailing window.

    Each sender is attributed to its most recent active day, which turns the distinct count into
    a sum. Senders are first counted by day and gap to their next active day, so only those
    aggregates are exploded over the following days.
    """
    gap_days = F.datediff(
        F.lead("day").over(
            Window.partitionBy("token_address", "from_address").orderBy("day")
        ),
        "day",
    )
    gap_counts = (
        transfers.filter(all_not_null("from_address"))
        .select("token_address", "from_address", day_bucket().alias("day"))
        .distinct()
        .withColumn("pause", F.least(gap_days, F.lit(max(window_days))))
        .groupBy("token_address", "day", "pause")
        .agg(F.count("*").alias("senders"))
        .withColumn("last_day", F.max("day").over(Window.partitionBy("token_address")))
    )
    day_offsets = F.sequence(
        F.lit(0), F.least(F.col("pause") - 1, F.datediff("last_day", "day"))
    )
    active_counts = [
        F.sum(F.when(F.col("age") < days, F.col("senders"))).alias(f"active_{days}d")
        for days in window_days
    ]
    daily_counts = (
        gap_counts.withColumn("age", F.explode(day_offsets))
        .groupBy("token_address", F.date_add("day", F.col("age")).alias("day"))
        .agg(*active_counts)
    )
    return fill_missing_days(daily_counts, ["token_address"])


def sender_retention(transfers: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping senders by the week of their first transfer."""
    sender_weeks = (
        transfers.filter(all_not_null("from_address"))
        .select("from_address", week_bucket().alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("from_address"))
        )
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    # Every sender is active in its cohort's first week, so the maximum count is the cohort size.
    return (
        sender_weeks.groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_senders"))
        .withColumn(
            "cohort_size",
            F.max("active_senders").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_senders") / F.col("cohort_size"))
    )


def sender_concentration(transfers: DataFrame, top: int = 20) -> DataFrame:
    """Compute the top senders' volume share and the Gini coefficient per chain, token and month.

    The coefficient uses the rank-based formula, which avoids comparing all pairs of senders.
    """
    group_keys = [*SERIES_KEY, "block_month"]
    sender_totals = (
        transfers.filter(
            all_not_null("token_address", "from_address") & (F.col("amount_raw") > 0)
        )
        .groupBy(*group_keys, "from_address")
        .agg(F.sum("amount_raw").alias("total"))
    )
    # Break ties by address so that a long run of equal totals can span several partitions.
    sorted_totals = OrderedRows.of(
        sender_totals, group_keys, [F.desc("total"), "from_address"]
    )
    ranked = sorted_totals.sum_before("rank", F.lit(1))
    total = F.col("total").cast("double")
    num_senders = F.count("*")
    gini = (
        num_senders - 1 - 2 * F.sum(F.col("rank") * total) / F.sum(total)
    ) / num_senders
    return ranked.rows.groupBy(*group_keys).agg(
        num_senders.alias("senders"),
        (F.sum(F.when(F.col("rank") < top, total)) / F.sum(total)).alias(
            f"top{top}_share"
        ),
        F.when(F.min("total") == F.max("total"), 0.0).otherwise(gini).alias("gini"),
    )


def address_profiles(transfers: DataFrame) -> DataFrame:
    """Build an activity profile for each address.

    A profile holds the sent and received transfer counts, the distinct counts of counterparties,
    tokens and active days, and the first and last transfer times.
    """

    def build_side(address: str, counterparty: str, is_sender: bool) -> Column:
        return build_struct(
            address=address,
            counterparty=F.nullif(counterparty, address),
            sends=F.lit(is_sender),
        )

    transfer_sides = transfers.filter(
        all_not_null("from_address", "to_address")
    ).select(
        "token_address",
        "block_time",
        explode_structs(
            build_side("from_address", "to_address", True),
            build_side("to_address", "from_address", False),
        ),
    )
    return transfer_sides.groupBy("address").agg(
        F.count_if("sends").alias("sent"),
        F.count_if(~F.col("sends")).alias("received"),
        F.count_distinct("counterparty").alias("counterparties"),
        F.count_distinct("token_address").alias("tokens"),
        F.count_distinct(day_bucket()).alias("active_days"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
    )


def daily_transfer_counts(transfers: DataFrame) -> DataFrame:
    """Count transfers per chain, token and day, omitting days without transfers."""
    token_transfers = transfers.filter(all_not_null("token_address"))
    return token_transfers.groupBy(*SERIES_KEY, day_bucket().alias("day")).agg(
        F.count("*").alias("transfers")
    )


def activity_spikes(
    transfers: DataFrame, days: int = 14, factor: float = 2.0
) -> DataFrame:
    """Find days when a token's transfer count is at least `factor` times its trailing median."""
    window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("day"))
    trailing_counts = daily_transfer_counts(transfers).withColumns(
        {
            "age": F.datediff("day", F.min("day").over(window)),
            "counts": F.sort_array(
                F.collect_list("transfers").over(window.rangeBetween(-days, -1)),
                asc=False,
            ),
        }
    )
    # Counts are sorted descending, so days without transfers are implicit zeros past the array end.
    middle_values = [
        F.zeroifnull(F.get("counts", i)) for i in ((days - 1) // 2, days // 2)
    ]
    baseline = F.col("baseline")
    count = F.col("transfers")
    return (
        trailing_counts.withColumn(
            "baseline", (middle_values[0] + middle_values[1]) / 2
        )
        .filter((F.col("age") >= days) & (baseline > 0) & (count >= factor * baseline))
        .select(*SERIES_KEY, "day", count, baseline, (count / baseline).alias("ratio"))
    )
