"""Registry of the jobs exposed by the CLI."""

from tilltape.models import (
    departments,
    propensity,
    recommendations,
    retention,
    segments,
    till_anomalies,
    volume_forecast,
)
from tilltape.operators import purchases
from tilltape.plans import (
    audits,
    cross_selling,
    feed_health,
    households,
    layouts,
    leaderboards,
    news,
    quotes,
    rewards,
    sales,
    sketches,
    timeliness,
    trading,
    volumes,
)
from tilltape.sources import stores
from tilltape.streaming import (
    cross_sell,
    dedup,
    ingest,
    kafka,
    leaderboard,
    lookups,
    loyalty,
    prices,
    publish,
    relay,
    retail_routing,
    security,
    shopping,
    ticker,
    topic_routing,
)

# Each job takes a StreamJob as its first argument.
STREAM_JOBS = (
    relay.relay_uppercase,
    relay.consume_quotes,
    retail_routing.route_purchases,
    retail_routing.watch_routes,
    topic_routing.route_to_topics,
    loyalty.track_rewards,
    cross_sell.pair_purchases,
    cross_sell.pair_typed_purchases,
    ticker.show_ticker,
    ticker.print_ticks,
    ticker.push_live_prices,
    leaderboard.publish_leaderboards,
    leaderboard.keep_sliding_boards,
    ingest.ingest_purchases,
    ingest.ingest_trades,
    publish.publish_purchases,
    publish.publish_trades,
    publish.publish_quotes,
    lookups.publish_clients,
    lookups.publish_companies,
    lookups.track_name_history,
    lookups.enrich_trades,
    shopping.keep_hourly_sales,
    shopping.track_visits,
    shopping.find_unmatched,
    security.audit_employee,
    security.audit_roster,
    security.alert_on_card_travel,
    dedup.drop_resent_trades,
    prices.keep_industry_prices,
    prices.alert_on_stale_quotes,
    prices.smooth_prices,
    kafka.import_topic,
    kafka.export_log,
)

# Each job takes a SparkSession or DataFrame parameters named after their tables, and returns a DataFrame.
BATCH_JOBS = (
    stores.export_table,
    purchases.mask_cards,
    purchases.to_patterns,
    purchases.to_rewards,
    purchases.correlate_purchases,
    layouts.bucket_by_customer,
    layouts.archive_purchases,
    layouts.remove_resends,
    rewards.replay_reward_totals,
    rewards.merge_reward_load,
    rewards.find_name_collisions,
    rewards.rank_members,
    rewards.measure_purchase_gaps,
    rewards.follow_cohorts,
    cross_selling.correlate_with_leftovers,
    cross_selling.measure_conversion,
    cross_selling.measure_item_affinity,
    cross_selling.relate_departments,
    feed_health.count_rejects,
    sales.rank_items,
    sales.roll_up_sales,
    sales.rank_item_flow,
    timeliness.assign_event_times,
    timeliness.profile_lateness,
    timeliness.weigh_grace_periods,
    audits.find_card_leaks,
    audits.find_discounters,
    audits.trace_returns,
    households.group_households,
    households.trace_exposure,
    volumes.fold_trades,
    volumes.replay_volume_changes,
    volumes.find_industry_conflicts,
    volumes.roll_up_volumes,
    leaderboards.rank_symbols,
    leaderboards.track_daily_places,
    leaderboards.replay_board_changes,
    quotes.describe_tick_changes,
    quotes.coalesce_ticks,
    quotes.merge_price_load,
    quotes.compact_quote_log,
    quotes.reconcile_feeds,
    quotes.measure_volatility,
    trading.compare_with_quotes,
    trading.value_positions,
    trading.build_price_bars,
    trading.find_quick_resales,
    trading.match_lots,
    trading.find_similar_traders,
    news.publish_headlines,
    news.measure_news_reaction,
    sketches.estimate_store_reach,
    sketches.estimate_period_reach,
    sketches.estimate_trade_sizes,
    sketches.find_hot_keys,
    propensity.train_cross_sell,
    propensity.score_cross_sell,
    retention.train_return_model,
    retention.score_returns,
    segments.segment_customers,
    recommendations.recommend_items,
    volume_forecast.forecast_volumes,
    departments.train_department_rules,
    departments.predict_departments,
    till_anomalies.rank_employee_days,
)
