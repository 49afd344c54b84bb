"""Tests for CSV reports and flat exports. Malformed lines and edge-case strings are synthetic."""

import random

from probelake.operators.flat import flatten
from probelake.plans.flat_exports import validate_flat_records
from tests.building import make_dataframe, key, make_json_line, make_measurement
from tests.comparing import rows_of


def run(country, success=True, runtime=1.0, platform="linux"):
    return make_json_line(
        probe_cc=country,
        annotations={"platform": platform},
        test_keys={"success": success},
        test_runtime=runtime,
    )


def test_rejected_flat_records_are_quarantined_with_all_reasons(spark, output):
    rows = [
        make_measurement(success=True, timeout=3, test_runtime=1.0),
        make_measurement(success=False),
    ]
    validate_flat_records(make_dataframe(spark, "measurements", rows), str(output))
    assert spark.read.parquet(str(output / "accepted")).count() == 1
    rejected_df = spark.read.parquet(str(output / "rejected"))
    assert rows_of(rejected_df["success", "reasons"]) == [
        (False, ["null_timeout", "null_runtime"])
    ]


def test_validation_reads_its_input_once(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        make_measurement(success=True, timeout=3, test_runtime=1.0),
        make_measurement(success=False),
    ]
    input_df = make_dataframe(spark, "measurements", rows)
    counts_df = validate_flat_records(
        input_df.mapInArrow(count_rows, input_df.schema), str(output)
    )
    assert rows_of(counts_df["accepted", "rejected"]) == [(1, 1)]
    assert rows_read.value == len(rows)
