"""Delivered CSV lines: splitting, widths, validation, quarantine and reading files."""

import os

import pytest
from pyspark.sql import functions as F

from netvigil.schema import FEATURES

# A made-up valid 41-field connection line.
GOOD = ",".join(
    {"bigint": "0", "double": "0.50", "string": "tcp"}[t] if i > 3 else ["12", "tcp", "http", "SF"][i]
    for i, (_, t) in enumerate(FEATURES)
)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_strict_scan_fails_on_the_first_bad_line(spark, data_root):
    from netvigil.plans.ingest import csv_scan

    with pytest.raises(ValueError, match=r"line \d+ is malformed"):
        csv_scan(spark, os.path.join(data_root, "sf0.01"))


def test_ingested_plus_quarantined_plus_blank_is_every_line(spark, data_root):
    from netvigil.plans.ingest import parsed_drops

    parsed = parsed_drops(spark, os.path.join(data_root, "sf0.01"))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("all"), F.count_if("valid").alias("ok"),
        F.count_if(~F.col("blank") & ~F.col("valid")).alias("bad"), F.count_if("blank").alias("blank"),
    ).first()
    assert counts["ok"] + counts["bad"] + counts["blank"] == counts["all"]
