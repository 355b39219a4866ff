"""Quality, envelope and storage jobs equal their DuckDB reference queries."""

from __future__ import annotations

import pytest

from storelens.plans import models, quality
from storelens.plans import reference_sql as ref
from tests.conftest import assert_same_rows

CASES = [
    (quality.duplicate_dimension_keys, ref.DUPLICATE_DIMENSION_KEYS_SQL),
    (quality.orphan_facts, ref.ORPHAN_FACTS_SQL),
    (quality.reused_transaction_ids, ref.REUSED_TRANSACTION_IDS_SQL),
    (quality.stock_net_change, ref.STOCK_NET_CHANGE_SQL),
    (quality.sales_stock_reconciliation, ref.SALES_STOCK_RECONCILIATION_SQL),
    (quality.match_sales_movements, ref.UNMATCHED_MOVEMENTS_SQL),
    (quality.drop_null_ids, ref.DROP_NULL_IDS_SQL),
    (quality.drop_future_events, ref.DROP_FUTURE_EVENTS_SQL),
    (quality.inventory_from_sales, ref.INVENTORY_FROM_SALES_SQL),
    (quality.decode_transactions, ref.DECODE_TRANSACTIONS_SQL),
    (quality.decode_inventories, ref.DECODE_INVENTORIES_SQL),
    (quality.quarantine_bad_lines, ref.QUARANTINE_BAD_LINES_SQL),
    (quality.quarantine_bad_messages, ref.QUARANTINE_BAD_MESSAGES_SQL),
    (quality.encode_transactions, ref.ENCODE_TRANSACTIONS_SQL),
    (quality.encode_inventories, ref.ENCODE_INVENTORIES_SQL),
    (models.scan_ndjson_typed, ref.SCAN_NDJSON_TYPED_SQL),
    (models.load_dimensions, ref.LOAD_DIMENSIONS_SQL),
    (models.sink_ndjson, ref.SINK_NDJSON_SQL),
    (models.sink_day_partitioned, ref.SINK_DAY_PARTITIONED_SQL),
    (models.reprocess_day_partition, ref.REPROCESS_DAY_PARTITION_SQL),
    (models.build_sales_models, ref.BUILD_SALES_MODELS_SQL),
    (models.refresh_sales_view, ref.REFRESH_SALES_VIEW_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_reference(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
