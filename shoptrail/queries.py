"""Registry of queries by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.audience.activity import (
    active_devices,
    approx_store_visitors,
    weekly_retention,
)
from shoptrail.plans.audience.identity import identity_clusters
from shoptrail.plans.audience.robots import burst_devices, unusual_device_scores
from shoptrail.plans.catalogue.affinity import (
    approx_similar_products,
    next_viewed_products,
    preferred_options,
)
from shoptrail.plans.catalogue.structure import product_communities, product_embeddings
from shoptrail.plans.exports.behaviour import (
    device_sample_export,
    export_behaviour_fields,
    first_records_per_type,
    pseudonymised_export,
)
from shoptrail.plans.exports.dumps import dumps_to_json, export_behaviour_from_dumps
from shoptrail.plans.loading.documents import (
    load_validated_documents,
    upsert_documents_into_store,
)
from shoptrail.plans.loading.dumps import restore_dumps_into_store
from shoptrail.plans.marketing.campaigns import (
    approx_campaign_overlap,
    campaign_attribution,
    campaign_removal_effects,
)
from shoptrail.plans.marketing.conversion import (
    abandoned_carts,
    product_conversion,
    recommendation_performance,
)
from shoptrail.plans.marketing.traffic import (
    local_hour_activity,
    referrer_traffic,
    search_terms,
)
from shoptrail.plans.models.forecast import store_order_forecast
from shoptrail.plans.models.next_event import next_event_prediction
from shoptrail.plans.models.propensity import purchase_propensity
from shoptrail.plans.models.recommendations import product_recommendations
from shoptrail.plans.models.segments import device_segments
from shoptrail.plans.publishing.chain import documents_to_revenue, events_to_revenue
from shoptrail.plans.publishing.publisher import publish_events, resume_publish
from shoptrail.plans.quality.collection import (
    field_completeness,
    remove_double_fired_events,
)
from shoptrail.plans.quality.documents import (
    document_type_profile,
    document_violations,
    nested_violations,
)
from shoptrail.plans.quality.dumps import dump_file_audit, dump_rule_violations
from shoptrail.plans.quality.inventory import storage_inventory
from shoptrail.plans.quality.readiness import dataset_readiness_counts
from shoptrail.plans.quality.repair import repair_dumps
from shoptrail.plans.revenue.incremental import incremental_revenue_load
from shoptrail.plans.revenue.lines import (
    checkout_cart_lines,
    corrected_revenue,
    price_cleaning_audit,
    revenue_line_accounting,
)
from shoptrail.plans.sales.baskets import (
    frequent_product_sets,
    products_bought_together,
)
from shoptrail.plans.sales.customers import customer_value, order_value_distribution
from shoptrail.plans.sales.prices import price_outliers, product_price_history
from shoptrail.plans.sales.products import (
    product_revenue_classes,
    revenue_by_option,
    weekly_top_products,
)
from shoptrail.plans.sales.trends import daily_revenue_trend, store_revenue_subtotals
from shoptrail.plans.site.pages import (
    approx_heavy_pages,
    page_distance_to_order,
    page_importance,
)
from shoptrail.plans.topic.monitoring import (
    approx_delivery_delay,
    store_topic_reconciliation,
    topic_partition_health,
)
from shoptrail.plans.topic.upkeep import (
    compact_topic,
    decode_topic_events,
    topic_dead_letters,
)
from shoptrail.plans.visits.flows import (
    checkout_funnel,
    event_transitions,
    frequent_event_sequences,
    paths_to_checkout,
)
from shoptrail.plans.visits.sessions import device_sessions, landing_page_performance
from shoptrail.streaming.archive import stream_deduplicated_archive
from shoptrail.streaming.carts import stream_cart_to_order
from shoptrail.streaming.counts import (
    stream_hourly_event_counts,
    stream_trending_products,
)
from shoptrail.streaming.devices import stream_device_profiles, stream_device_sessions
from shoptrail.streaming.publishing import stream_publish_documents
from shoptrail.streaming.revenue import stream_revenue_totals

Query = Callable[[SparkSession, str], DataFrame]

_ALL_QUERIES = (
    incremental_revenue_load,
    checkout_cart_lines,
    revenue_line_accounting,
    price_cleaning_audit,
    corrected_revenue,
    documents_to_revenue,
    events_to_revenue,
    publish_events,
    resume_publish,
    export_behaviour_fields,
    pseudonymised_export,
    device_sample_export,
    first_records_per_type,
    export_behaviour_from_dumps,
    dumps_to_json,
    load_validated_documents,
    upsert_documents_into_store,
    restore_dumps_into_store,
    field_completeness,
    remove_double_fired_events,
    document_violations,
    nested_violations,
    document_type_profile,
    dump_file_audit,
    dump_rule_violations,
    dataset_readiness_counts,
    storage_inventory,
    repair_dumps,
    store_topic_reconciliation,
    topic_partition_health,
    approx_delivery_delay,
    decode_topic_events,
    topic_dead_letters,
    compact_topic,
    products_bought_together,
    frequent_product_sets,
    order_value_distribution,
    customer_value,
    product_price_history,
    price_outliers,
    weekly_top_products,
    product_revenue_classes,
    revenue_by_option,
    daily_revenue_trend,
    store_revenue_subtotals,
    checkout_funnel,
    event_transitions,
    paths_to_checkout,
    frequent_event_sequences,
    device_sessions,
    landing_page_performance,
    campaign_attribution,
    campaign_removal_effects,
    approx_campaign_overlap,
    abandoned_carts,
    product_conversion,
    recommendation_performance,
    referrer_traffic,
    local_hour_activity,
    search_terms,
    weekly_retention,
    active_devices,
    approx_store_visitors,
    identity_clusters,
    burst_devices,
    unusual_device_scores,
    page_importance,
    page_distance_to_order,
    approx_heavy_pages,
    next_viewed_products,
    approx_similar_products,
    preferred_options,
    product_communities,
    product_embeddings,
    store_order_forecast,
    next_event_prediction,
    purchase_propensity,
    product_recommendations,
    device_segments,
    stream_deduplicated_archive,
    stream_cart_to_order,
    stream_hourly_event_counts,
    stream_trending_products,
    stream_device_sessions,
    stream_device_profiles,
    stream_publish_documents,
    stream_revenue_totals,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _ALL_QUERIES}
