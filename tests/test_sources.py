"""Readers of the publishers' delimited files, checked by round trips through files the test writes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from regionlake.schemas import NEWS_COLUMNS, POLICY_FILE_COLUMNS
from regionlake.sources.tables import (
    scan_cases_csv,
    scan_csv_header,
    scan_news_tsv,
    scan_policy_csv,
    scan_tsv_lookup,
)


def test_typed_csv_binds_by_position_and_nulls_bad_fields(spark, scratch):
    path = os.path.join(scratch, "cases.csv")
    with open(path, "w") as f:
        f.write("date,key,new confirmed,b,c,d,e,f,g,h\n")
        f.write("2020-03-01,US,5,0,,,5,0,,\n")
        f.write("2020-03-02,US,2.5,1,,,7,1,,\n")
    rows = scan_cases_csv(spark, path).orderBy("date").collect()
    assert [r.new_confirmed for r in rows] == [5, None]
    assert rows[1].new_deceased == 1 and rows[1].key == "US"


def test_policy_file_header_with_spaces_maps_onto_declared_names(spark, small_raw_dir, scratch):
    src = spark.read.parquet(f"{small_raw_dir}/policy_responses.parquet")
    spaced = src.toDF(*[c.replace("_", " ") for c in src.columns])
    spaced.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{scratch}/policy")
    back = scan_policy_csv(spark, f"{scratch}/policy")
    assert back.columns == [n for n, _ in POLICY_FILE_COLUMNS]
    assert back.count() == src.count()
    assert back.agg(F.sum("StringencyIndex")).first()[0] == src.agg(F.sum("StringencyIndex")).first()[0]


def test_news_exports_read_as_headerless_tab_separated_days(spark, small_raw_dir, scratch):
    src = spark.read.parquet(f"{small_raw_dir}/news_events.parquet")
    days = sorted(r[0] for r in src.select("DATEADDED").distinct().limit(2).collect())
    for d in days:
        out = f"{scratch}/tmp_{d}"
        src.where(F.col("DATEADDED") == d).coalesce(1).write.mode("overwrite").option("sep", "\t").csv(out)
        part = [p for p in os.listdir(out) if p.startswith("part-")][0]
        os.replace(os.path.join(out, part), os.path.join(scratch, f"{d}.export.CSV"))
    back = scan_news_tsv(spark, scratch, days)
    assert back.columns == [n for n, _ in NEWS_COLUMNS]
    assert back.count() == src.where(F.col("DATEADDED").isin(days)).count()


def test_lookup_with_padded_header_names(spark, scratch):
    path = os.path.join(scratch, "crosswalk.csv")
    # Made-up lookup rows with the padded header the publisher uses.
    with open(path, "w") as f:
        f.write("Country name \tFIPS 10-4 \tISO 3166-1\n")
        f.write("Germany \tGM \tDE\n")
    df = scan_tsv_lookup(spark, path, ["country_name", "fips_10_4", "iso_3166_1"])
    assert [tuple(r) for r in df.collect()] == [("Germany ", "GM ", "DE")]
    assert scan_csv_header(spark, path, sep="\t").columns == ["Country name ", "FIPS 10-4 ", "ISO 3166-1"]
