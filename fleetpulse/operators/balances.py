"""Daily case balances: open, new, carried-over and closed cases, and their roll-forward.

Inputs are the flagged copy classes of :func:`fleetpulse.operators.lifecycle.flag_classes`
(or row-level flags, where every row weighs 1). Distinct counts of assets are taken in
two steps: first one row per (group, asset) with 0/1 indicators, which runs without a
shuffle because the flags come out of a window partitioned by asset; then a small
aggregate per group. This avoids Spark's row expansion for several distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date
from fleetpulse.operators.lifecycle import WEIGHT


def _weight(df: DataFrame) -> Column:
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1).cast("bigint")


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0))


def _count_assets(indicator: str, key: str = "asset_id") -> Column:
    """Distinct non-null assets whose per-asset indicator is 1."""
    return F.count(F.when((F.col(indicator) == 1) & F.col(key).isNotNull(), 1))


def daily_case_summary(flags: DataFrame) -> DataFrame:
    """Open, new, carried-over and closed cases per device type and day.

    open_cases and previously_opened_cases count distinct assets; new_cases and
    closed_cases sum the flags, so repeated rows add to them.
    """
    w = _weight(flags)
    per_asset = flags.groupBy("device_type", "date", "asset_id").agg(
        _flag(F.col("new_case") == 0).alias("_old"),
        F.sum(F.col("new_case") * w).alias("_new"),
        F.sum(F.col("closed_case") * w).alias("_closed"),
    )
    return per_asset.groupBy("device_type", "date").agg(
        F.count("asset_id").alias("open_cases"),
        F.sum("_new").cast("bigint").alias("new_cases"),
        _count_assets("_old").alias("previously_opened_cases"),
        F.sum("_closed").cast("bigint").alias("closed_cases"),
    )


def case_balance_next_row(summary: DataFrame, as_of: DateLike) -> DataFrame:
    """Balance each day's closures against the next reported day of the same type.

    The next row may be more than a day later; ``net_cases`` can go negative. Today's
    row is dropped only after the next-row values are taken.
    """
    w = Window.partitionBy("device_type").orderBy("date")
    t = F.lit(as_date(as_of))
    out = summary.select(
        "device_type",
        "date",
        F.lead("new_cases").over(w).alias("new_cases"),
        F.lead("previously_opened_cases").over(w).alias("starting_balance"),
        F.col("closed_cases"),
        (F.lead("open_cases").over(w) - F.col("closed_cases")).alias("net_cases"),
    ).filter(F.col("date") != t)
    return out.orderBy(F.col("device_type").asc_nulls_last(), F.col("date").desc_nulls_first())


def posted_rows(flags: DataFrame) -> DataFrame:
    """Post every flagged row twice: its opening to the day before, its closing to its day.

    ``flags`` may lack the inventory and clinic ids where a report doesn't need them.
    """
    entries = F.array(
        F.struct(
            F.date_sub("date", 1).alias("date"),
            F.col("new_case").alias("new_case"),
            F.lit(0).alias("closed_case"),
        ),
        F.struct(
            F.col("date").alias("date"),
            F.lit(0).alias("new_case"),
            F.col("closed_case").alias("closed_case"),
        ),
    )
    before, after = ([c for c in names if c in flags.columns] for names in (("ams_id", "asset_id", "cmh_id"), ("device_type",)))
    return flags.select(*before, *after, F.inline(entries)).select(
        *before, "date", *after,
        F.col("new_case").cast("int").alias("new_case"),
        F.col("closed_case").cast("int").alias("closed_case"),
    )


def case_ledger(flags: DataFrame) -> DataFrame:
    """The posted rows as a set: exact duplicates removed, NULLs comparing equal."""
    return posted_rows(flags).distinct()


def _rollforward_indicators(ledger: DataFrame, as_of: DateLike, keys: list[str]) -> DataFrame:
    t = F.lit(as_date(as_of))
    return (
        ledger.filter(F.col("date") != t)
        .groupBy(*keys, "asset_id")
        .agg(
            _flag(F.col("new_case") == 0).alias("_start"),
            _flag(F.col("new_case") == 1).alias("_new"),
            _flag(F.col("closed_case") == 1).alias("_closed"),
        )
    )


def _rollforward_measures() -> list[Column]:
    start, new, closed = (_count_assets(c) for c in ("_start", "_new", "_closed"))
    return [
        start.alias("starting_balance"),
        new.alias("new_cases"),
        closed.alias("closed_cases"),
        (start + new - closed).alias("net_cases"),
    ]


def case_rollforward(ledger: DataFrame, as_of: DateLike) -> DataFrame:
    """Starting balance + new - closed = net cases, per device type and day.

    Reads the ledger (or the posted rows; repeats do not change distinct counts) and
    drops today. A row dated ``d0 - 1`` appears, and new cases are dated the day
    before their first failing day.
    """
    per_asset = _rollforward_indicators(ledger, as_of, ["device_type", "date"])
    out = per_asset.groupBy("device_type", "date").agg(*_rollforward_measures())
    return out.orderBy(F.col("device_type").asc_nulls_last(), F.col("date").desc_nulls_first())


def asset_clinic_map(issues: DataFrame) -> DataFrame:
    """One clinic and inventory id per asset: independent maxima over its whole history."""
    return issues.groupBy("asset_id").agg(
        F.max("ams_id").alias("ams_id"), F.max("cmh_id").alias("cmh_id")
    )


def account_ranks(accounts: DataFrame) -> DataFrame:
    """Distinct (cmh_id, ranking) pairs; a clinic with two account rows keeps both ranks."""
    return accounts.select("cmh_id", "ranking").distinct()


def case_rollforward_by_rank(
    ledger: DataFrame, clinic_map: DataFrame, accounts: DataFrame, as_of: DateLike
) -> DataFrame:
    """The roll-forward split by clinic rank; the clinic comes from the asset's map."""
    per_asset = _rollforward_indicators(ledger, as_of, ["device_type", "date"])
    with_clinic = per_asset.join(clinic_map.select("asset_id", "cmh_id"), "asset_id", "left")
    ranked = with_clinic.join(account_ranks(accounts), "cmh_id", "left")
    out = ranked.groupBy(
        "device_type", "date", F.col("ranking").cast("string").alias("clinic_ranking")
    ).agg(*_rollforward_measures())
    return out.orderBy(F.col("date").desc_nulls_first(), F.col("device_type").asc_nulls_last())


def closing_counts(flags: DataFrame) -> DataFrame:
    """Distinct carried-over and closed assets per device type and day."""
    per_asset = flags.groupBy("device_type", "date", "asset_id").agg(
        _flag(F.col("new_case") == 0).alias("_old"),
        _flag(F.col("closed_case") == 1).alias("_closed"),
    )
    return per_asset.groupBy("device_type", "date").agg(
        _count_assets("_old").alias("starting_balance_2"),
        _count_assets("_closed").alias("closed_cases"),
    )


def opening_counts(flags: DataFrame) -> DataFrame:
    """Distinct carried-over and new assets per device type, dated a day earlier."""
    shifted = flags.withColumn("date", F.date_sub("date", 1))
    per_asset = shifted.groupBy("device_type", "date", "asset_id").agg(
        _flag(F.col("new_case") == 0).alias("_old"),
        _flag(F.col("new_case") == 1).alias("_new"),
    )
    return per_asset.groupBy("device_type", "date").agg(
        _count_assets("_old").alias("starting_balance"),
        _count_assets("_new").alias("new_cases"),
    )


def report_dates(issues: DataFrame) -> DataFrame:
    """Every date of the opening or closing counts; calendar gaps are not filled.

    Each failing row closes on its own day and opens on the day before.
    """
    days = F.array("date", F.date_sub("date", 1))
    return issues.filter(F.col("date").isNotNull()).select(F.explode(days).alias("date")).distinct()


def clinic_daily_summary(flags: DataFrame) -> DataFrame:
    """Failing assets, new and closed cases per clinic and day (NULL clinic is a group)."""
    w = _weight(flags)
    per_asset = flags.groupBy("cmh_id", "date", "asset_id").agg(
        F.sum(F.col("new_case") * w).alias("_new"),
        F.sum(F.col("closed_case") * w).alias("_closed"),
    )
    return per_asset.groupBy("cmh_id", "date").agg(
        F.count("asset_id").alias("failing_assets"),
        F.sum("_new").cast("bigint").alias("new_cases"),
        F.sum("_closed").cast("bigint").alias("closed_cases"),
    )
