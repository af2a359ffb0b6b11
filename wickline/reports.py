"""The reports that the command line can run, by name. Each takes a session and a warehouse folder."""

from wickline.analytics import backtest, cross_market, per_symbol, single_market
from wickline.models import anomalies, factors, taker_share, volume
from wickline.plans import (
    aggregate,
    backfill,
    coverage,
    generate,
    ingest,
    maintenance,
    profiling,
    provenance,
    quality,
    reconcile,
    universe,
)

REPORTS = {
    report.__name__: report
    for report in (
        universe.market_universe,
        universe.listing_history,
        universe.symbol_market_map,
        backfill.tile_fetch_tasks,
        backfill.split_fetch_tasks,
        backfill.page_extents,
        backfill.resume_fetch_queue,
        backfill.fetch_progress,
        coverage.history_coverage,
        coverage.missing_hours,
        coverage.missing_runs,
        coverage.gap_refetch_plan,
        coverage.feed_freshness,
        coverage.funding_schedule_gaps,
        ingest.page_rejects,
        generate.extraction_rejects,
        aggregate.current_aggregates,
        aggregate.aggregates_point_in_time,
        maintenance.compact_raw_klines,
        maintenance.latest_events_per_kind,
        maintenance.event_version_history,
        reconcile.queue_dead_letters,
        reconcile.late_event_report,
        reconcile.reconcile_raw_to_events,
        reconcile.reconcile_events_to_aggregates,
        provenance.wide_row_lineage,
        provenance.fetch_call_audit,
        quality.candle_rule_violations,
        quality.unfinished_candles,
        quality.candle_revisions,
        quality.aggregate_completeness,
        profiling.write_lag_quantiles,
        profiling.distinct_event_keys,
        profiling.heavy_markets,
        single_market.daily_candles,
        single_market.dense_hourly_series,
        single_market.rolling_market_stats,
        single_market.ewma_volatility,
        single_market.return_quantiles,
        single_market.taker_flow,
        single_market.open_interest_changes,
        single_market.liquidation_episodes,
        cross_market.consolidated_hourly,
        cross_market.exchange_price_spread,
        cross_market.funding_carry_daily,
        cross_market.top_markets_daily,
        cross_market.market_beta,
        cross_market.leader_correlations,
        backtest.funding_carry_backtest,
        per_symbol.combined_quote_volume,
        per_symbol.latest_open_interest_with_ratio,
        per_symbol.long_short_positioning,
        factors.return_factor_loadings,
        factors.market_segments,
        volume.volume_forecast,
        taker_share.taker_share_imputation,
        anomalies.bar_anomaly_scores,
    )
}
