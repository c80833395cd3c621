"""Research queries on daily data: panels, indicators, cross-sections, sectors, correlations and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.symbols import ADJUSTED_CLASSES, in_classes, symbol_class
from marketlake.operators.membership import (
    build_membership_intervals,
    get_snapshot_dates,
)
from marketlake.operators.prices import compute_adjusted_prices
from marketlake.queries.inputs import Inputs
from marketlake.research import (
    anomalies,
    components,
    correlation,
    cross_section,
    indicators,
    models,
    panels,
    patterns,
    risk,
    sectors,
    signals,
    strategies,
)
from marketlake.runtime import create_scratch_folder
from marketlake.schemas import (
    CORPORATE_ACTIONS,
    HOLIDAYS,
    MEMBER_LISTING,
    SECTOR_LISTING,
    SYMBOL_LISTING,
)
from marketlake.sources import listings

DEFAULT_SPLIT_DATE = date(2025, 7, 1)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily stock and fund returns adjusted for corporate actions, with turnover and market-cap weight."""
    returns = panels.daily_returns(Inputs(spark, folder).history())
    return returns.select(
        "symbol", "date", symbol_class().alias("class"), "ret", "turnover", "weight"
    )


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars into backward-adjusted weekly and monthly bars."""
    return panels.period_bars(Inputs(spark, folder).history())


def calendar_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build a panel of all trading days in each stock's and fund's history, forward-filling prices over suspensions."""
    inputs = Inputs(spark, folder)
    return panels.calendar_panel(inputs.history(), inputs.read(HOLIDAYS))


def rolling_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages, volatility bands and the one-year high from adjusted closes."""
    return indicators.rolling_indicators(Inputs(spark, folder).history())


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum drawdown and recovery date for each stock and fund."""
    return indicators.max_drawdown(Inputs(spark, folder).history())


def dividend_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing one-year cash dividends per share and dividend yield for each stock and fund bar."""
    inputs = Inputs(spark, folder)
    bars = inputs.daily_bars().filter(in_classes(ADJUSTED_CLASSES))
    return indicators.dividend_yield(bars, inputs.read(CORPORATE_ACTIONS))


def limit_streaks(
    spark: SparkSession, folder: str, limit_pct: float = 9.9
) -> DataFrame:
    """Find each stock's limit-up and limit-down streaks and its subsequent performance."""
    return indicators.limit_streaks(Inputs(spark, folder).stock_history(), limit_pct)


def macd_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MACD and RSI over the full adjusted history of each stock and fund."""
    return indicators.macd_rsi(Inputs(spark, folder).history())


def holder_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cost basis of each stock's current holders."""
    return indicators.estimate_holder_cost(Inputs(spark, folder).stock_history())


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily advancers, decliners, traded amount and market value, per exchange and overall."""
    return cross_section.compute_market_breadth(Inputs(spark, folder).stock_history())


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten gainers, losers and most traded stocks, with their names."""
    inputs = Inputs(spark, folder)
    return cross_section.top_movers(
        inputs.stock_history(), listings.symbol_names(inputs.read(SYMBOL_LISTING))
    )


def ex_date_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market-adjusted stock returns for the ten bars before and after ex-dates."""
    return cross_section.run_ex_date_event_study(Inputs(spark, folder).stock_returns())


def momentum_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly performance of stock quintiles ranked by trailing three-month momentum."""
    return cross_section.compute_momentum_quintiles(
        Inputs(spark, folder).stock_returns()
    )


def turnover_rank_ic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily rank correlation (rank IC) between turnover and the next return."""
    return cross_section.turnover_rank_ic(Inputs(spark, folder).stock_returns())


def stock_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's yearly volatility and beta against the value-weighted market."""
    return cross_section.compute_stock_beta(Inputs(spark, folder).stock_returns())


def factor_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily factor returns for size, recent return and turnover."""
    return cross_section.compute_factor_returns(Inputs(spark, folder).stock_returns())


def sector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily value-weighted index for each sector from its current members."""
    inputs = Inputs(spark, folder)
    return sectors.sector_index(inputs.stock_returns(), inputs.sector_members())


def sector_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sectors weekly using point-in-time membership."""
    inputs = Inputs(spark, folder)
    sector_listing = inputs.read(SECTOR_LISTING)
    member_listing = inputs.read(MEMBER_LISTING)
    intervals = build_membership_intervals(
        listings.get_sector_members_by_pull(sector_listing, member_listing),
        get_snapshot_dates(member_listing),
    )
    return sectors.compute_sector_rotation(
        inputs.stock_returns(), intervals, listings.get_sectors(sector_listing)
    )


def sector_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members shared by each pair of sectors."""
    return sectors.sector_overlap(Inputs(spark, folder).sector_members())


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each stock's top five peers by return correlation."""
    return correlation.find_correlated_peers(Inputs(spark, folder).stock_returns())


def correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components in the graph of stocks with strongly correlated returns."""
    return correlation.find_correlation_clusters(Inputs(spark, folder).stock_returns())


def correlation_spanning_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build the maximum spanning tree of stock return correlations."""
    return correlation.build_correlation_spanning_tree(
        Inputs(spark, folder).stock_returns()
    )


def similar_price_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """For each stock, find five windows in other stocks' history that are similar to its last twenty days."""
    return patterns.find_similar_patterns(Inputs(spark, folder).stock_returns())


def return_components(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each stock's loadings on the top three principal components of daily returns."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    store.replace(
        components.COMPONENT_LOADINGS,
        components.compute_principal_components(inputs.stock_returns()),
    )
    return store.read(components.COMPONENT_LOADINGS)


def volatility_forecast(
    spark: SparkSession,
    folder: str,
    split_date: date = DEFAULT_SPLIT_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on dates before `split_date` and return each stock's actual and forecast daily range from then on."""
    history = Inputs(spark, folder).stock_history()
    return models.forecast_volatility(
        history, split_date, model_folder or create_scratch_folder(spark, "model")
    ).predictions


def direction_model(
    spark: SparkSession,
    folder: str,
    split_date: date = DEFAULT_SPLIT_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each stock's probability of beating the daily median from `split_date` on, training on earlier dates."""
    returns = Inputs(spark, folder).stock_returns()
    return models.predict_direction(
        returns, split_date, model_folder or create_scratch_folder(spark, "model")
    ).predictions


def stock_style_clusters(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Cluster stocks into five styles by volatility, trading activity and size."""
    return models.fit_style_clusters(
        Inputs(spark, folder).stock_returns(),
        model_folder or create_scratch_folder(spark, "model"),
    )


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all stock and fund bars by anomaly score."""
    return anomalies.compute_anomaly_scores(Inputs(spark, folder).history())


def tradable_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily universe of tradable stocks from point-in-time data."""
    inputs = Inputs(spark, folder)
    return strategies.tradable_universe(
        inputs.daily_bars(), inputs.read(SYMBOL_LISTING), inputs.read(HOLIDAYS)
    )


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a grid of moving-average rules on every stock, net of costs, selecting by prior-year performance."""
    inputs = Inputs(spark, folder)
    prices = compute_adjusted_prices(
        inputs.daily_bars(), inputs.read(CORPORATE_ACTIONS), "stock", "hfq"
    )
    return strategies.walk_forward_backtest(prices)


def neutralized_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute winsorized daily momentum, volatility and turnover, neutralized for size and point-in-time industry."""
    inputs = Inputs(spark, folder)
    sector_listing = inputs.read(SECTOR_LISTING)
    member_listing = inputs.read(MEMBER_LISTING)
    industries = listings.get_sectors(sector_listing).filter(
        "block_type = 'industry' AND block_level = 1"
    )
    members = listings.get_sector_members_by_pull(sector_listing, member_listing).join(
        industries, "block_code", "left_semi"
    )
    return signals.compute_neutralized_signals(
        inputs.stock_returns(),
        build_membership_intervals(members, get_snapshot_dates(member_listing)),
    )


def sector_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sector's daily value at risk by one-year historical simulation, alongside its realized loss."""
    inputs = Inputs(spark, folder)
    return risk.compute_sector_value_at_risk(
        inputs.stock_returns(), inputs.sector_members()
    )
