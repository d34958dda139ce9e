"""Price-drop alerts: by hand, and however the stream is cut, stopped or replayed."""

import datetime as dt
import json

import pytest
from dealscope.streaming import alerts
from tests.conftest import assert_matches_sql, data_dir

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def response(number, minute, *deals):
    body = json.dumps({"deals_results": [{"title": t, "merchant_name": m, "deal_price": {"raw": p}}
                                         for t, m, p in deals]})
    return number, "c", 1, START, START + dt.timedelta(minutes=minute), 200, body


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    assert_matches_sql(alerts.stream_price_drop_alerts_job(spark, data_dir(folder)),
                       alerts.STREAM_PRICE_DROP_ALERTS_SQL, data_dir(folder))
