"""Physical plan shape of the main jobs: shuffles, pushdown and Python evaluation."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_windows_share_one_shuffle_and_no_python(spark, sf_small):
    from candlewick.operators import features
    from candlewick.plans import bars

    plan = _plan(features.add_features(bars.clean_bars(spark, sf_small)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_table_shuffles_rows_once_by_series_chunk(spark, sf_small):
    from candlewick.plans import bars

    plan = _plan(bars.bar_features(spark, sf_small))
    row_shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(symbol" in line and "_part" in line]
    assert len(row_shuffles) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_print_bars_aggregate_partially_before_shuffling(spark, sf_small):
    from candlewick.plans import prints

    plan = _plan(prints.daily_bars_from_prints(spark, sf_small))
    # A partial aggregate per shuffle: de-duplication and the (symbol, date) bars.
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 4


def test_scan_reads_only_needed_columns(spark, sf_small):
    from candlewick.plans import prints

    plan = _plan(prints.approx_distinct_prints_per_day(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "price" not in scan and "venue" not in scan


def test_bars_from_prints_leave_unused_columns_unread(spark, sf_small):
    from candlewick.plans import prints

    scan = [line for line in _plan(prints.intraday_vwap(spark, sf_small)).splitlines() if "FileScan parquet" in line][0]
    assert "price" in scan and "venue" not in scan and "cond" not in scan


def test_top_movers_limits_each_date_before_the_shuffle(spark, sf_small):
    from candlewick.plans import reports

    plan = _plan(reports.top_movers(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_filters_on_clean_bars_do_not_type_cells_again(spark, sf_small):
    from candlewick.plans import bars

    filters = [line for line in _plan(bars.clean_bars(spark, sf_small)).splitlines() if "Filter" in line and "FileScan" not in line]
    assert filters and not any("try_cast" in line for line in filters)


def test_rows_and_their_outcomes_come_from_one_series_without_a_join(spark, sf_small):
    from candlewick.plans import backtests, bars, training

    for rows in (backtests.forecasting_rows(bars.clean_bars(spark, sf_small)), training.assembled_forward(spark, sf_small)):
        assert "Join [file_path" not in _plan(rows)


def test_filters_on_delivered_bars_do_not_cut_paths_again(spark, sf_small):
    from candlewick.plans import bars, tables

    plan = _plan(tables.delivered_bars(bars.bar_lines(spark, sf_small)))
    filters = [line for line in plan.splitlines() if "Filter" in line and "FileScan" not in line]
    assert filters and not any("substring_index" in line for line in filters)


def test_a_merge_finds_its_buckets_without_reading_bars(spark, sf_small):
    from candlewick.plans import bars, tables

    scan = [line for line in _plan(tables.touched_buckets(bars.bar_lines(spark, sf_small))).splitlines() if "FileScan" in line][0]
    assert "file_mtime" in scan and "close" not in scan


def test_bars_are_dealt_out_before_repeated_keys_are_counted(spark, sf_small):
    from candlewick.plans import reports

    plan = _plan(reports.duplicate_bar_keys(spark, sf_small)).splitlines()
    first = max(k for k, line in enumerate(plan) if "Aggregate" in line)
    assert any("Exchange hashpartitioning(symbol" in line for line in plan[first:])


def test_trades_are_dealt_out_before_replays_are_dropped(spark, sf_small):
    from candlewick.plans import activity

    plan = _plan(activity.trade_moves_from_close(spark, sf_small)).splitlines()
    scan = next(k for k, line in enumerate(plan) if "FileScan" in line and "print_id" in line)
    above = next(line for line in reversed(plan[:scan]) if "Exchange" in line or "Aggregate" in line)
    assert "Exchange hashpartitioning(print_id" in above
