"""Tests for loading tables with declared schemas and rolling back loads. All data is synthetic."""

import pytest
from probelake.plans.warehouse import IntegrityError, MeasurementWarehouse
from tests.building import make_dataframe, key, make_measurement
from tests.comparing import rows_of


def test_warehouse_load_is_atomic_on_interruption_or_integrity_error(
    spark, output, stop_at_commit
):
    def make_batch(*asns):
        return make_dataframe(
            spark, "measurements", [make_measurement(probe_asn=asn) for asn in asns]
        )

    warehouse = MeasurementWarehouse(spark, str(output))
    warehouse.load("a", make_batch("AS1", None))
    networks_before = rows_of(warehouse.dimension("network"))
    with stop_at_commit(2):
        warehouse.load("b", make_batch("AS2"))
    assert rows_of(warehouse.dimension("network")) == networks_before
    assert warehouse.load("b", make_batch("", None)) and not warehouse.load(
        "b", make_batch("AS3")
    )
    assert set(networks_before) < set(rows_of(warehouse.dimension("network")))

    warehouse._add_members = lambda name, runs: warehouse.dimension(name)
    with pytest.raises(IntegrityError):
        warehouse.load("c", make_batch("AS4"))
    assert warehouse.facts().count() == 4
