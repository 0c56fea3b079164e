from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quayside.operators import chunks, lookup, ordered
from quayside.plans.crm import pulls
from quayside.sources import keyed_tables
from quayside.sources.warehouse import Warehouse
from tests.support import start_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 3)
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(chunks, "MAX_INLINE_BOUNDS", 1)
    monkeypatch.setattr(pulls, "OFFSETS_PER_BLOCK", 4)
    monkeypatch.setattr(keyed_tables, "KEYS_PER_RANGE", 2)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
