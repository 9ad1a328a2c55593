"""Jobs compared with DuckDB statements of the same result at sf0.01."""

import pytest

from feedforge.plans import curation, feeds, graphs, io, landing, orders, producers, stores
from feedforge.plans.oracles import sql_text
from tests.compare import assert_same, rows_of_duckdb, rows_of_spark

CASES = [
    (landing.row_ordinal, "landed_row_positions.sql"),
    (landing.row_fingerprint, "landed_row_ids.sql"),
    (landing.landing_as_text, "landed_rows_as_text.sql"),
    (landing.landing_scan, "all_landed_rows.sql"),
    (curation.processed_ids, "curated_ids.sql"),
    (curation.unprocessed_rows, "uncurated_landed_rows.sql"),
    (curation.next_batch, "next_ten_uncurated.sql"),
    (curation.latest_history, "newest_fifteen_history.sql"),
    (stores.history_dedup, "history_one_row_per_id.sql"),
    (feeds.offset_gaps, "unobserved_offset_runs.sql"),
    (feeds.redelivered_messages, "bodies_at_several_positions.sql"),
    (feeds.late_arrivals, "late_first_landings.sql"),
    (graphs.identifier_fanout, "identifier_usage.sql"),
    (orders.order_documents, "order_lines_flat.sql"),
    (orders.order_payment_totals, "payment_method_totals.sql"),
    (orders.warehouse_sku_volume, "warehouse_product_volume.sql"),
    (orders.order_total_mismatch, "orders_off_their_lines.sql"),
    (orders.sku_pairs, "products_bought_together.sql"),
    (producers.route_by_mode, "request_routes.sql"),
    (graphs.shared_ip_bursts, "address_bursts.sql"),
    (graphs.shared_identifier_links, "customers_sharing_identifiers.sql"),
    (graphs.customer_activity_profile, "customer_spending_with_risk.sql"),
    (orders.order_nesting, "nested_orders.sql"),
    (stores.history_csv_export, "exported_history.sql"),
    (stores.snapshot_replace, "order_store.sql"),
    (stores.landing_compaction, "all_landed_rows.sql"),
    (io.landing_sink, "all_landed_rows.sql"),
    (io.history_scan, "all_curated_rows.sql"),
    (io.topic_source, "all_pending_records.sql"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, job, sql, scale):
    sf = request.getfixturevalue(scale)
    df = job(spark, sf)
    assert_same(rows_of_spark(df), rows_of_duckdb(sql_text(sql), sf, df.columns))
