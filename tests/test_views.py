"""Tests for a store's derived tables and SQL views."""

import re
from collections import Counter
from datetime import timedelta
from itertools import count
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from marketlake import tables
from marketlake.folders import Folder
from marketlake.operators.adjust import derive_history
from marketlake.operators.prices import latest_factors
from marketlake.plans import derived as derived_jobs
from marketlake.plans.daily_bars import adopt_tables, commit_past_bars, upsert_revisions
from marketlake.plans.derived import (
    apply_action_edition,
    catch_up_derived,
    derived_is_stale,
    refresh_derived,
)
from marketlake.plans.update import run_daily_update
from marketlake.plans.views import read_priced_history, publish_views
from marketlake.queries.adjustment import PRICE_VIEWS, stock_qfq
from marketlake.runtime import alongside, run_concurrently
from marketlake.schemas import (
    ARCHIVES,
    CORE_TABLES,
    CORPORATE_ACTIONS,
    DAILY_BARS,
    HOLIDAYS,
    LATEST_FACTORS,
    PRICED_BARS,
)
from marketlake.sources.landing import Landing
from marketlake.store import TableChange, Store
from tests import vendor
from tests.support import (
    make_action,
    assert_rows_equal,
    make_bar,
    day,
    make_dataframe,
    get_physical_plan,
    to_tuples,
    read_rows_written_since,
)

STOCK, FUND = "sh600000", "sh510300"
BARS = [
    make_bar(symbol, trade_date, 10.0)
    for symbol in (STOCK, FUND)
    for trade_date in ("2024-12-31", "2025-01-02")
]
SPLITS = [
    make_action(0, 11, STOCK, "2025-01-01", c3=3),
    make_action(1, 11, FUND, "2025-01-01", c3=3),
]


@pytest.fixture
def derived(spark, store) -> Store:
    rows_by_table = {DAILY_BARS: BARS, CORPORATE_ACTIONS: SPLITS}
    adopt_tables(
        store,
        {
            table: make_dataframe(spark, table, rows)
            for table, rows in rows_by_table.items()
        },
    )
    refresh_derived(store)
    return store


def create_reader_session(store: Store):
    """Publish the views and return a new session that shares only the catalog with the writer session."""
    publish_views(store)
    reader = store.spark.newSession()
    reader.sql(f"USE {store.database}")
    return reader


def assert_fully_derived(store: Store) -> None:
    recomputed_df = derive_history(
        store.read(DAILY_BARS), store.read(CORPORATE_ACTIONS)
    ).select(PRICED_BARS.columns)
    assert_rows_equal(store.read(PRICED_BARS), recomputed_df, 0, 0)
    assert_rows_equal(store.read(LATEST_FACTORS), latest_factors(recomputed_df), 0, 0)
    assert not derived_is_stale(store)


def test_new_store_tables_and_views_are_queryable(store):
    names = [
        *PRICE_VIEWS,
        "daily_metrics",
        "adjust_factors",
        *(table.name for table in CORE_TABLES),
    ]

    assert (
        create_reader_session(store)
        .sql(" UNION ALL ".join(f"SELECT 1 FROM {name}" for name in names))
        .isEmpty()
    )


def test_price_view_joins_bars_only_with_latest_factors(derived):
    reader = create_reader_session(derived)
    reader.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    plan = get_physical_plan(reader.table("v_stock_qfq"))

    assert re.findall(r"Left keys \[\d+\]: \[(.*)#\d+\]", plan) == ["symbol"]


def test_unadjusted_price_query_skips_latest_factors_join(derived):
    plan = get_physical_plan(
        create_reader_session(derived).sql(
            "SELECT symbol, date, close, floatmv FROM v_stock_bfq"
        )
    )

    assert not re.search("Join|latest_factors", plan)


def test_price_view_scan_skips_other_asset_class(spark, tmp_path):
    store = Store.create(spark, str(tmp_path / "store"), buckets=1)
    dates = [str(day("2025-01-01") + timedelta(n)) for n in range(250)]
    bars = [
        make_bar(f"{prefix}{n:03d}", trade_date, 10.0)
        for prefix in ("sh600", "sh510")
        for n in range(20)
        for trade_date in dates
    ]
    adopt_tables(store, {DAILY_BARS: make_dataframe(spark, DAILY_BARS, bars)})
    refresh_derived(store)
    reader = create_reader_session(store)
    reader.conf.set("spark.sql.adaptive.enabled", "false")

    for view in ("v_stock_hfq", "v_etf_hfq"):
        view_df = reader.table(view)

        assert len(view_df.collect()) == len(bars) / 2
        scan = view_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            len(bars) / 2
            <= scan.metrics().apply("numOutputRows").value()
            < len(bars) * 0.6
        )


def test_views_return_each_bar_once_despite_nulls_duplicates_and_missing_factors(
    spark, store
):
    null_close_bar = (STOCK, None, None, None, None, None, None, day("2025-01-03"))
    adopt_tables(
        store,
        {
            DAILY_BARS: make_dataframe(
                spark,
                DAILY_BARS,
                [*BARS, *BARS, null_close_bar, make_bar(None, "2025-01-02", 1.0)],
            )
        },
    )
    refresh_derived(store)
    store.append(
        DAILY_BARS,
        make_dataframe(spark, DAILY_BARS, [make_bar("sz000001", "2025-01-06", 4.0)]),
    )
    reader = create_reader_session(store)

    for view in ("v_stock_bfq", "v_stock_qfq"):
        view_df = reader.sql(f"SELECT symbol, close, qfq_factor FROM {view}")

        assert_rows_equal(
            view_df,
            [
                (STOCK, 10.0, 1.0),
                (STOCK, 10.0, 1.0),
                (STOCK, None, 1.0),
                ("sz000001", 4.0, 1.0),
            ],
        )


def test_backward_adjusted_views_use_plain_scans_split_at_last_derived_date(derived):
    reader = create_reader_session(derived)

    for view in ("v_stock_hfq", "v_etf_hfq"):
        plan = get_physical_plan(reader.table(view))

        assert not re.search("Join|Subquery|Exchange", plan)
        assert re.search(r"PartitionFilters: .*year#\d+ >= 2025", plan) and re.search(
            r"date#\d+ > 2025-01-02", plan
        )


def test_reader_sees_unique_keys_and_consistent_views_throughout_commit(
    spark, derived, monkeypatch
):
    reader = create_reader_session(derived)
    derived.append(
        DAILY_BARS,
        make_dataframe(
            spark,
            DAILY_BARS,
            [make_bar(symbol, "2025-01-03", 4.0) for symbol in (STOCK, FUND)],
        ),
    )
    derived.append(
        CORPORATE_ACTIONS,
        make_dataframe(
            spark, CORPORATE_ACTIONS, [make_action(2, 11, STOCK, "2025-01-03", c3=2)]
        ),
    )
    all_views_query = " UNION ALL ".join(
        f"SELECT '{view}', symbol, date, close, change_pct FROM {view}"
        for view in PRICE_VIEWS
    )
    run_sql, snapshots = SparkSession.sql, []

    def capture_snapshot() -> None:
        snapshots.append(sorted(to_tuples(run_sql(reader, all_views_query))))

    def wrap_with_snapshot(method, is_mutation=lambda *_: True):
        def wrapper(*args):
            result = method(*args)
            if is_mutation(*args):
                capture_snapshot()
            return result

        return wrapper

    capture_snapshot()
    monkeypatch.setattr(
        SparkSession,
        "sql",
        wrap_with_snapshot(
            run_sql, lambda _, statement: not statement.startswith("SELECT")
        ),
    )
    monkeypatch.setattr(
        Store,
        "stage",
        wrap_with_snapshot(Store.stage, lambda _, change: change.batch is None),
    )
    monkeypatch.setattr(Folder, "write", wrap_with_snapshot(Folder.write))
    refresh_derived(derived)

    *earlier_snapshots, final_snapshot = snapshots
    assert len(earlier_snapshots) >= 4 and all(
        rows == earlier_snapshots[0] != final_snapshot for rows in earlier_snapshots
    )
    assert [
        Counter(Counter(row[:3] for row in rows).values())
        for rows in (earlier_snapshots[0], final_snapshot)
    ] == [{1: 18}] * 2


def test_query_reads_consistent_snapshot_across_tables_during_concurrent_commits(
    spark, derived
):
    reader = create_reader_session(derived)
    states = [derived.folder.read("published.json").decode()]
    derived.append(
        DAILY_BARS,
        make_dataframe(spark, DAILY_BARS, [make_bar(STOCK, "2025-01-03", 4.0)]),
    )
    refresh_derived(derived)
    states.append(derived.folder.read("published.json").decode())
    names = ("v_stock_qfq", "daily_bars", "latest_factors")
    row_counts = []
    query = " UNION ALL ".join(
        f"SELECT symbol FROM {name} WHERE date = '2025-01-03'" for name in names
    )

    def toggle_published_state() -> None:
        for iteration in count():
            tables.publish(spark, derived.database, derived.root, states[iteration % 2])
            if len(row_counts) == 8 or iteration > 5000:
                return

    with alongside(spark, toggle_published_state):
        row_counts.extend(len(reader.sql(query).collect()) for _ in range(8))

    assert set(row_counts) <= {0, len(names)}


def test_interrupted_publish_keeps_old_views_until_republished(
    spark, derived, monkeypatch
):
    def raise_interrupted(*_) -> None:
        raise InterruptedError

    reader = create_reader_session(derived)
    derived.append(
        DAILY_BARS,
        make_dataframe(spark, DAILY_BARS, [make_bar(STOCK, "2025-01-03", 4.0)]),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "publish", raise_interrupted)
        refresh_derived(derived)

    assert_rows_equal(
        reader.sql("SELECT close FROM v_stock_hfq"), [(10.0,), (30.0,), (4.0,)]
    )
    publish_views(Store.open(spark, derived.root))
    assert_rows_equal(
        reader.sql("SELECT close FROM v_stock_hfq"), [(10.0,), (30.0,), (12.0,)]
    )


def test_daily_update_restores_outdated_and_missing_views_with_no_pending_work(
    spark, derived, tmp_path
):
    derived.replace(HOLIDAYS, make_dataframe(spark, HOLIDAYS, [(day("2025-01-01"),)]))
    reader = create_reader_session(derived)
    state_before = derived.published()
    expected = {
        view: to_tuples(reader.table(view)) for view in ("v_stock_qfq", "v_etf_hfq")
    }
    reader.sql("ALTER VIEW v_stock_qfq AS SELECT 1 AS close")
    reader.sql("DROP VIEW v_etf_hfq")

    run_daily_update(derived, Landing(spark, str(tmp_path)), day("2025-01-02"))

    for view, rows in expected.items():
        assert_rows_equal(reader.table(view), rows)
    assert derived.published() == state_before


def test_bucketing_derived_rows_adds_no_shuffle(derived):
    bars_df = derived.read(DAILY_BARS)
    actions_df = derived.read(CORPORATE_ACTIONS)

    for num_buckets in (derived.buckets, 7):
        history_df = derive_history(bars_df, actions_df, partitions=num_buckets)
        plan = get_physical_plan(
            tables.laid_out(history_df, PRICED_BARS, 1, num_buckets)
        )

        shuffle_keys = re.findall(
            r"Arguments: hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan)
        )
        assert (
            shuffle_keys == ["symbol, date", "symbol"] and plan.count(") Exchange") == 2
        )


def test_stored_prices_are_sorted_and_group_by_symbol_without_shuffle(spark, derived):
    later_bars = [
        make_bar(f"sh6001{n:02d}", f"2025-01-0{day_of_month}", 1.0)
        for day_of_month in (7, 3, 6)
        for n in reversed(range(20))
    ]
    derived.append(DAILY_BARS, make_dataframe(spark, DAILY_BARS, later_bars))
    refresh_derived(derived)

    stored_df = derived.read(PRICED_BARS)

    assert "Exchange" not in get_physical_plan(latest_factors(stored_df))
    keys_per_file = [
        pq.ParquetFile(urlparse(path).path).read(list(PRICED_BARS.key))
        for path in stored_df.inputFiles()
    ]
    assert len(keys_per_file) <= 2 * derived.buckets and all(
        to_tuples(keys) == sorted(to_tuples(keys)) for keys in keys_per_file
    )


def test_date_range_read_prunes_year_partitions_and_symbol_buckets(spark, derived):
    index_bars = [
        make_bar("sh000001", trade_date, 3000.0)
        for trade_date in ("2024-12-31", "2025-01-03")
    ]
    derived.append(
        DAILY_BARS,
        make_dataframe(
            spark, DAILY_BARS, [*index_bars, make_bar(STOCK, "2025-01-03", 4.0)]
        ),
    )
    publish_views(derived)

    later_df = read_priced_history(derived, STOCK, start=day("2025-01-01"))
    earlier_df = read_priced_history(derived, STOCK, end=day("2024-12-31"))

    for df, year in ((later_df, "2025"), (earlier_df, "2024")):
        scanned_partitions = {
            re.search(r"/(\w+)/batch=\d+/year=(\d+)", path).groups()
            for path in df.inputFiles()
        }
        assert scanned_partitions - {("daily_bars", year)} == {("priced_bars", year)}
        assert f"SelectedBucketsCount: 1 out of {derived.buckets}" in get_physical_plan(
            df
        )
    assert to_tuples(later_df.select("position", "close", "change_pct")) == [
        (1, 10, 200),
        (2, 4, None),
    ]
    assert (
        to_tuples(
            read_priced_history(derived, "sh000001", day("2025-01-01")).select(
                DAILY_BARS.columns
            )
        )
        == index_bars[1:]
    )


def test_views_include_appended_bars_before_derived_refresh(spark, derived):
    reader = create_reader_session(derived)
    assert reader.table("v_stock_qfq").count() == 2
    Store.create(spark, derived.root).append(
        DAILY_BARS,
        make_dataframe(spark, DAILY_BARS, [make_bar(STOCK, "2025-01-03", 12.0)]),
    )

    def query_view(view: str, factor_column: str) -> list[tuple]:
        return to_tuples(
            reader.sql(
                f"SELECT close, change_pct, {factor_column} FROM {view} ORDER BY date"
            )
        )

    assert query_view("v_stock_hfq", "hfq_factor") == [
        (10, 0, 1),
        (30, 200, 3),
        (12, None, 1),
    ]
    assert query_view("v_stock_qfq", "qfq_factor") == [
        (3.33, 0, 1 / 3),
        (10, 200, 1),
        (4, None, 1 / 3),
    ]
    assert query_view("v_etf_qfq", "qfq_factor") == [(3.333, 0, 1 / 3), (10, 200, 1)]


def test_revised_and_late_bars_are_visible_before_metrics_refresh(spark, derived):
    reader = create_reader_session(derived)
    bars_df = make_dataframe(
        spark,
        DAILY_BARS,
        [make_bar(STOCK, "2025-01-02", 11.0), make_bar(STOCK, "2025-01-01", 7.0)],
    )

    commit_past_bars(derived, bars_df, derived.updating(DAILY_BARS, bars_df, [2025]))

    view_df = reader.sql("SELECT close, change_pct, hfq_factor FROM v_stock_bfq")
    assert_rows_equal(view_df, [(10, 0, 1), (7, None, 1), (11, 200, 3)])
    assert reader.table("daily_metrics").count() == len(BARS)
    catch_up_derived(derived)
    assert_fully_derived(derived)


@pytest.mark.parametrize("late_day", ["2025-01-01", "2025-01-03"])
def test_bar_committed_during_refresh_leaves_derived_tables_stale(
    spark, derived, monkeypatch, late_day
):
    def commit_late_bar_and_derive(*args, **kwargs):
        late_df = make_dataframe(spark, DAILY_BARS, [make_bar(STOCK, late_day, 11.0)])
        commit_past_bars(derived, late_df, TableChange(DAILY_BARS, late_df))
        return derive_history(*args, **kwargs)

    derived.append(
        DAILY_BARS,
        make_dataframe(spark, DAILY_BARS, [make_bar(STOCK, "2025-01-06", 12.0)]),
    )
    with monkeypatch.context() as patch:
        patch.setattr(derived_jobs, "derive_history", commit_late_bar_and_derive)
        refresh_derived(derived)

    assert derived_is_stale(derived)
    catch_up_derived(derived)
    assert_fully_derived(derived)


def test_refresh_is_noop_when_inputs_are_unchanged(derived):
    state_before = derived.published()

    refresh_derived(derived)
    catch_up_derived(derived)

    assert derived.published() == state_before


def test_empty_result_does_not_overwrite_derived_tables(spark, derived):
    derived.replace(
        DAILY_BARS,
        make_dataframe(spark, DAILY_BARS, [make_bar("sh000001", "2025-01-02", 3000.0)]),
    )

    refresh_derived(derived)

    assert derived.read(PRICED_BARS).count() == len(BARS)


def test_new_action_snapshot_rewrites_only_affected_rows_and_matches_full_recompute(
    spark, derived
):
    actions_df = make_dataframe(
        spark,
        CORPORATE_ACTIONS,
        [make_action(5, 11, STOCK, "2025-01-01", c3=2), (6, *SPLITS[1][1:])],
    )
    version_before = derived.edition(PRICED_BARS)

    restated_df = apply_action_edition(derived, actions_df)

    assert to_tuples(
        restated_df.select("symbol", "old_hfq_factor", "new_hfq_factor")
    ) == [(STOCK, 3, 2)]
    rewritten_df = read_rows_written_since(derived, PRICED_BARS, version_before)
    assert to_tuples(rewritten_df.select(DAILY_BARS.columns)) == [
        make_bar(STOCK, "2025-01-02", 10.0)
    ]
    assert_fully_derived(derived)
    assert_rows_equal(derived.read(CORPORATE_ACTIONS), actions_df)
    assert apply_action_edition(derived, actions_df).isEmpty()


def test_restating_one_symbol_does_not_mark_new_date_as_derived(spark, derived):
    derived.append(
        DAILY_BARS,
        make_dataframe(
            spark,
            DAILY_BARS,
            [make_bar(symbol, "2025-01-03", 9.0) for symbol in (STOCK, FUND)],
        ),
    )
    actions_df = make_dataframe(spark, CORPORATE_ACTIONS, SPLITS[1:])

    apply_action_edition(derived, actions_df)
    catch_up_derived(derived)

    assert_fully_derived(derived)


def test_restatement_switches_from_per_symbol_to_full_partition_above_threshold(
    spark, derived, monkeypatch
):
    monkeypatch.setattr(derived_jobs, "RESTATED_SYMBOL_YEARS", 1)
    reader = create_reader_session(derived)
    replaced_scopes = []
    for ratios in ((2, 3), (2, 5)):
        splits = [
            make_action(n, 11, symbol, "2025-01-01", c3=ratios[n])
            for n, symbol in enumerate((STOCK, FUND))
        ]

        apply_action_edition(derived, make_dataframe(spark, CORPORATE_ACTIONS, splits))

        replaced_scopes.append(list(derived.edition(PRICED_BARS).since))
        assert_rows_equal(
            reader.table("adjust_factors").select("hfq_factor"),
            [(float(n),) for n in (1, 1, *ratios)],
        )
    assert replaced_scopes == [[f"2025/{STOCK}"], ["2025"]]


def test_concurrent_rewrites_of_same_partition_are_serialized(spark, derived):
    revisions_df = make_dataframe(
        spark, ARCHIVES, [vendor.make_day_archive("2025-01-02", {FUND: 11.0})]
    )
    actions_df = make_dataframe(
        spark,
        CORPORATE_ACTIONS,
        [make_action(0, 11, STOCK, "2025-01-01", c3=2), SPLITS[1]],
    )

    run_concurrently(
        spark,
        lambda: upsert_revisions(derived, revisions_df, day("2025-01-02")),
        lambda: apply_action_edition(derived, actions_df),
    )

    latest_df = derived.read(PRICED_BARS, [2025]).select(
        "symbol", "close", "hfq_factor"
    )
    assert_rows_equal(latest_df, [(STOCK, 10.0, 2.0), (FUND, 11.0, 3.0)])
