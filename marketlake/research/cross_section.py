"""Cross-sectional analyses of all stocks on each date.

A date's rows are only aggregated, limited to the top N or ranked in parallel, so no task holds an entire date.
Per-date results are broadcast back, since their size is bounded by the number of trading days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    daily_symbol_window,
    round_to_digits,
    cumulative_window,
)
from marketlake.operators.membership import display_names
from marketlake.operators.ranking import (
    with_row_number,
    compute_rank_correlation,
    top_n_per_group,
)
from marketlake.operators.regression import fit_least_squares
from marketlake.research.panels import weighted_return
from marketlake.runtime import checkpoint


def compute_market_breadth(history: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, median change, amount and float market value per market and for `all`.

    The exact median stores one count per distinct change, which is cheap because changes are multiples of 0.01%.
    """
    change = F.col("change_pct")
    running_window = cumulative_window(Window.partitionBy("market").orderBy("date"))
    return (
        history.withColumn(
            "market", F.explode(F.array(F.substring("symbol", 1, 2), F.lit("all")))
        )
        .groupBy("date", "market")
        .agg(
            F.count("*").alias("stocks"),
            F.count_if(change > 0).alias("advancers"),
            F.count_if(change < 0).alias("decliners"),
            F.median(change).alias("median_change"),
            F.sum("amount").alias("amount"),
            F.sum("floatmv").alias("floatmv"),
        )
        .withColumn(
            "ad_line",
            F.sum(F.col("advancers") - F.col("decliners")).over(running_window),
        )
    )


def top_movers(history: DataFrame, names: DataFrame, top_n: int = 10) -> DataFrame:
    """Return daily leaderboards of the top gainers, top losers and highest turnover, with display names."""
    scores = {
        "gainers": F.col("change_pct"),
        "losers": -F.col("change_pct"),
        "turnover": F.col("turnover"),
    }
    boards = F.array(
        *(
            F.struct(F.lit(board).alias("board"), score.alias("score"))
            for board, score in scores.items()
        )
    )
    entries = history.select(
        "date", "symbol", "close", "change_pct", "turnover", F.inline(boards)
    )
    entries = entries.filter(F.col("score") > 0)
    return (
        top_n_per_group(
            entries, ["date", "board"], [F.desc("score"), "symbol"], top_n, "position"
        )
        .join(display_names(names), "symbol", "left")
        .select(
            "date",
            "board",
            "position",
            "symbol",
            "name",
            "close",
            "change_pct",
            "turnover",
        )
    )


def run_ex_date_event_study(returns: DataFrame, max_offset: int = 10) -> DataFrame:
    """Compute the mean abnormal return at each offset within `max_offset` bars of cash and of share ex-dates."""
    is_cash_only = (
        (F.col("bonus") == 0) & (F.col("rights") == 0) & (F.col("split") == 1)
    )
    event_kind = F.when(
        F.col("actions") > 0, F.when(is_cash_only, "cash").otherwise("shares")
    )
    returns = checkpoint(
        returns.select("symbol", "date", "ret", event_kind.alias("kind"))
    )
    market_returns = returns.groupBy("date").agg(F.avg("ret").alias("market"))
    window = daily_symbol_window()
    running_window = cumulative_window(Window.partitionBy("kind").orderBy("bar_offset"))
    event_rets = F.array(
        *(
            F.lead("abnormal", offset).over(window)
            for offset in range(-max_offset, max_offset + 1)
        )
    )
    return (
        returns.join(F.broadcast(market_returns), "date")
        .withColumn("abnormal", F.col("ret") - F.col("market"))
        .select("kind", event_rets.alias("around"))
        .filter(F.isnotnull("kind"))
        .select("kind", F.posexplode("around").alias("place", "abnormal"))
        .filter(F.isnotnull("abnormal"))
        .groupBy("kind", (F.col("place") - max_offset).alias("bar_offset"))
        .agg(F.count("*").alias("events"), F.avg("abnormal").alias("mean_abnormal"))
        .withColumn("cumulative", F.sum("mean_abnormal").over(running_window))
    )


def compute_momentum_quintiles(returns: DataFrame) -> DataFrame:
    """Rank stocks into monthly quintiles by prior three-month growth, and measure each quintile's growth that month."""
    by_month = returns.groupBy("symbol", F.trunc("date", "month").alias("month"))
    monthly = checkpoint(by_month.agg(F.product(F.col("ret") + 1).alias("growth")))
    window = Window.partitionBy("symbol").orderBy("month")
    next_month = F.add_months("month", 1)
    traded_months = monthly.select(F.col("month").alias("month_start")).distinct()
    scored = (
        monthly.select(
            "symbol",
            next_month.alias("month_start"),
            (F.lag("month", 2).over(window) == F.add_months("month", -2)).alias(
                "has_three_months"
            ),
            (
                F.lag("growth", 2).over(window)
                * F.lag("growth").over(window)
                * F.col("growth")
            ).alias("score"),
            F.when(
                F.lead("month").over(window) == next_month,
                F.lead("growth").over(window),
            ).alias("next_growth"),
        )
        .filter(F.col("has_three_months"))
        .join(F.broadcast(traded_months), "month_start", "left_semi")
    )
    quintile = (5 * (F.col("number") - 1) / F.col("date_rows")).cast("int") + 1
    return (
        with_row_number(
            scored,
            [round_to_digits("score", 9), "symbol"],
            "number",
            per_date="month_start",
        )
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            F.count("*").alias("stocks"),
            F.avg("score").alias("mean_score"),
            F.count("next_growth").alias("held"),
            F.avg("next_growth").alias("mean_growth"),
        )
    )


def turnover_rank_ic(returns: DataFrame, min_stocks: int = 5) -> DataFrame:
    """Compute the daily rank correlation (rank IC) between turnover and each stock's next return."""
    pairs = (
        returns.withColumn("next_ret", F.lead("ret").over(daily_symbol_window()))
        .filter((F.col("turnover") > 0) & F.isnotnull("next_ret"))
        .select("date", "turnover", round_to_digits("next_ret", 12).alias("next_ret"))
    )
    correlations = compute_rank_correlation(
        pairs, "date", "turnover", "next_ret"
    ).filter(F.col("rows") >= min_stocks)
    return correlations.withColumnsRenamed({"rows": "stocks", "correlation": "rank_ic"})


def compute_stock_beta(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute beta and alpha against the value-weighted market return, plus volatility, per stock and year."""
    returns = checkpoint(returns.select("symbol", "date", "ret", "weight"))
    market_returns = (
        returns.filter(F.col("weight") > 0)
        .groupBy("date")
        .agg(weighted_return().alias("market"))
    )
    return (
        returns.join(F.broadcast(market_returns), "date")
        .groupBy("symbol", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("days"),
            F.regr_slope("ret", "market").alias("beta"),
            F.regr_intercept("ret", "market").alias("alpha"),
            F.stddev_samp("ret").alias("volatility"),
        )
        .filter(F.col("days") >= min_days)
    )


def compute_factor_returns(returns: DataFrame, min_stocks: int = 8) -> DataFrame:
    """Regress each date's returns on log size, lagged return and lagged turnover.

    All estimates are null if the solution is not unique or if all returns are equal.
    """
    exposures = {
        "size_coef": F.ln("weight"),
        "ret_coef": F.lag("ret").over(daily_symbol_window()),
        "turnover_coef": F.lag("turnover").over(daily_symbol_window()),
    }
    complete_rows = returns.withColumns(exposures).dropna(subset=list(exposures))
    fits = fit_least_squares(complete_rows, "ret", list(exposures), ["date"]).filter(
        F.col("rows") >= min_stocks
    )
    terms = {"intercept": F.col("intercept")} | {
        name: F.get("coefficients", i) for i, name in enumerate(exposures)
    }
    estimate_cols = (
        F.when(F.isnotnull("r2"), term).alias(name) for name, term in terms.items()
    )
    return fits.select("date", F.col("rows").alias("stocks"), *estimate_cols, "r2")
