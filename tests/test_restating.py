"""Tests for restating symbols after a corporate action revision: tables read, and malformed or late-arriving bars."""

import pytest

from marketlake.plans.daily_bars import adopt_tables, commit_past_bars
from marketlake.plans.derived import (
    apply_action_edition,
    catch_up_derived,
    read_derived_history,
    refresh_derived,
)
from marketlake.schemas import CORPORATE_ACTIONS, DAILY_BARS, PRICED_BARS
from marketlake.store import TableChange, Store
from tests.support import make_action, assert_rows_equal, make_bar, day, make_dataframe
from tests.test_views import BARS, FUND, SPLITS, STOCK, assert_fully_derived

REVISED_ACTIONS = [make_action(0, 11, STOCK, "2025-01-01", c3=2), SPLITS[1]]


def load_and_derive(store: Store, bars: list[tuple]) -> None:
    rows_by_table = {DAILY_BARS: bars, CORPORATE_ACTIONS: SPLITS}
    adopt_tables(
        store,
        {
            table: make_dataframe(store.spark, table, rows)
            for table, rows in rows_by_table.items()
        },
    )
    refresh_derived(store)


def test_restatement_does_not_reread_daily_bars(spark, store, monkeypatch):
    load_and_derive(store, BARS)
    store.append(
        DAILY_BARS,
        make_dataframe(spark, DAILY_BARS, [make_bar(STOCK, "2025-01-03", 9.0)]),
    )
    catch_up_derived(store)
    original_read, tables_read = store.read, set()

    def spy_read(table, *args, **kwargs):
        tables_read.add(table)
        return original_read(table, *args, **kwargs)

    monkeypatch.setattr(store, "read", spy_read)
    restated_df = apply_action_edition(
        store, make_dataframe(spark, CORPORATE_ACTIONS, REVISED_ACTIONS)
    )

    assert PRICED_BARS in tables_read and DAILY_BARS not in tables_read
    assert_rows_equal(
        restated_df.select("symbol", "old_hfq_factor", "new_hfq_factor"),
        [(STOCK, 3.0, 2.0)] * 2,
    )
    assert_fully_derived(store)


@pytest.mark.parametrize(
    ("edition", "factors"),
    [
        (
            [
                *REVISED_ACTIONS,
                REVISED_ACTIONS[0],
                make_action(2, 11, None, "2025-01-01", c3=5),
            ],
            [(STOCK, 4)],
        ),
        ([], [(STOCK, 1), (FUND, 1)]),
    ],
)
def test_restatement_matches_full_recompute_with_nulls_duplicates_or_empty_edition(
    spark, store, edition, factors
):
    close_only_bar = (STOCK, None, None, None, 10.0, None, None, day("2024-12-30"))
    load_and_derive(
        store,
        [
            *BARS,
            *BARS,
            close_only_bar,
            make_bar(None, "2025-01-02", 1.0),
            (*BARS[0][:-1], None),
        ],
    )

    restated_df = apply_action_edition(
        store, make_dataframe(spark, CORPORATE_ACTIONS, edition)
    )

    assert_rows_equal(restated_df.select("symbol", "new_hfq_factor"), factors)
    assert_fully_derived(store)


def test_restatement_uses_late_arriving_bar_without_deriving_its_metrics(spark, store):
    load_and_derive(store, BARS)
    late_bars_df = make_dataframe(
        spark, DAILY_BARS, [make_bar(STOCK, "2025-01-01", 7.0)]
    )
    commit_past_bars(store, late_bars_df, TableChange(DAILY_BARS, late_bars_df))

    restated_df = apply_action_edition(
        store, make_dataframe(spark, CORPORATE_ACTIONS, REVISED_ACTIONS)
    )

    assert_rows_equal(
        restated_df.select("symbol", "date", "new_preclose"),
        [(STOCK, day("2025-01-02"), 7.0)],
    )
    assert read_derived_history(store).count() == len(BARS)


def test_restatement_skips_rows_whose_bars_were_deleted(spark, store):
    load_and_derive(store, BARS)
    store.replace(
        DAILY_BARS,
        make_dataframe(spark, DAILY_BARS, [make_bar("sh000001", "2025-01-02", 3000.0)]),
    )
    refresh_derived(store)

    assert apply_action_edition(
        store, make_dataframe(spark, CORPORATE_ACTIONS, REVISED_ACTIONS)
    ).isEmpty()
