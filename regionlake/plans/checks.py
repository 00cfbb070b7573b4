"""Data-quality jobs: duplicates, gaps, ranges, orphans, consistency and rejects.

These go beyond the row-count and NOT NULL checks of the pipelines: they
say which keys repeat, which days are missing, which values leave their
documented range and which references have no match, and they set the
rows staging cannot use aside in a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlake.functions.dates import is_valid_date
from regionlake.operators.joins import maybe_broadcast
from regionlake.operators.profiling import union_all
from regionlake.plans.profiling import orphan_counts
from regionlake.plans.staging import STAGE_CROSSWALK_SQL, crosswalk_frame
from regionlake.schemas import POLICY_RANGES
from regionlake.session import new_work_dir
from regionlake.sources.sinks import read_table, write_table
from regionlake.sources.tables import RawTables

# Natural keys of the raw daily inputs and the event feed.
NATURAL_KEYS = {
    "case_reports": ["key", "date"],
    "mobility_reports": ["key", "date"],
    "search_trends": ["key", "date"],
    "news_events": ["GLOBALEVENTID"],
    "policy_responses": ["CountryCode", "RegionCode", "date"],
}


def duplicate_keys_frame(df: DataFrame, label: str, keys: list[str]) -> DataFrame:
    """Repeated natural keys, split into exact repeats and conflicting versions.

    NULL equals NULL when grouping.  Rows of a key are equal when the smallest
    and the greatest of their hashes are, so only keys and hashes are
    shuffled, however many columns the rows have, and they combine map-side.
    A hash skips NULLs, so it also takes in which columns are NULL.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    per_key = df.select(*keys, row.alias("__row")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"), (F.min("__row") != F.max("__row")).alias("__differ")
    )
    return per_key.agg(
        F.count_if(F.col("__rows") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum("__rows") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("extra_rows"),
        F.count_if("__differ").cast("bigint").alias("conflicting_keys"),
    ).select(
        F.lit(label).alias("table"), F.lit(",".join(keys)).alias("key_columns"),
        "duplicate_keys", "extra_rows", "conflicting_keys",
    )


def check_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return union_all([duplicate_keys_frame(getattr(raw, t), t, keys) for t, keys in NATURAL_KEYS.items()])


def missing_dates_frame(cases: DataFrame) -> DataFrame:
    """Per key: first and last day, days present, and calendar days missing in between."""
    per_key = cases.where(F.col("date").isNotNull()).groupBy("key").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_distinct("date").cast("bigint").alias("days_present"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return per_key.withColumn("missing_days", (span - F.col("days_present")).cast("bigint"))


def check_missing_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return missing_dates_frame(RawTables(spark, raw_dir).case_reports)


CHECK_MISSING_DATES_SQL = """
SELECT key, min(date) AS first_day, max(date) AS last_day, count(DISTINCT date) AS days_present,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM case_reports WHERE date IS NOT NULL GROUP BY key
"""


def value_ranges_frame(policy: DataFrame, index: DataFrame) -> DataFrame:
    """Values outside their documented range, one scan per table; NULL is never a violation."""
    outside = [
        F.count_if(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))).cast("bigint").alias(c)
        for c, lo, hi in POLICY_RANGES
    ]
    policy_counts = policy.agg(*outside)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(lo).alias("min_allowed"), F.lit(hi).alias("max_allowed"), F.col(c).alias("violations"))
        for c, lo, hi in POLICY_RANGES
    ])
    policy_rows = policy_counts.select(F.lit("policy_responses").alias("table"), F.explode(entries).alias("e")).select(
        "table", "e.*"
    )
    level = F.col("aggregation_level")
    as_int = level.try_cast("int")
    bad_level = level.isNotNull() & (as_int.isNull() | (as_int < 0) | (as_int > 2))
    index_rows = index.agg(F.count_if(bad_level).cast("bigint").alias("violations")).select(
        F.lit("region_index").alias("table"), F.lit("aggregation_level").alias("column"),
        F.lit(0.0).alias("min_allowed"), F.lit(2.0).alias("max_allowed"), "violations",
    )
    return policy_rows.unionByName(index_rows)


def check_value_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return value_ranges_frame(raw.policy_responses, raw.region_index)


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and distinct values whose region or country reference has no match."""
    return orphan_counts(spark, raw_dir)


def totals_consistency_frame(cases: DataFrame) -> DataFrame:
    """Per key: days whose new count can be checked against the running total, and mismatches.

    Only (key, day) pairs whose rows all agree are used; a day is checked
    when the previous calendar day is also such a pair and the three values
    are present.  The window is per key, bounded by its calendar.
    """
    rows = cases.where(F.col("date").isNotNull())
    versions = rows.distinct()
    per_day = versions.groupBy("key", "date").agg(
        (F.count(F.lit(1)) == 1).alias("clean"),
        F.max("total_confirmed").cast("bigint").alias("total"),
        F.max("new_confirmed").cast("bigint").alias("new"),
    )
    w = Window.partitionBy("key").orderBy("date")
    prev = per_day.select(
        "key", "date", "clean", "total", "new",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("clean").over(w).alias("prev_clean"),
        F.lag("total").over(w).alias("prev_total"),
    )
    checked = (
        F.col("clean") & F.coalesce(F.col("prev_clean"), F.lit(False))
        & (F.col("prev_date") == F.date_sub("date", 1))
        & F.col("total").isNotNull() & F.col("prev_total").isNotNull() & F.col("new").isNotNull()
    )
    mismatch = checked & ((F.col("total") - F.col("prev_total")) != F.col("new"))
    return prev.groupBy("key").agg(
        F.count_if(checked).cast("bigint").alias("checked_days"),
        F.count_if(mismatch).cast("bigint").alias("mismatches"),
    )


def cases_totals_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return totals_consistency_frame(RawTables(spark, raw_dir).case_reports)


# --------------------------------------------------------------------------- rejects

REJECT_REASONS = {
    "case_reports": ["unknown_key", "null_date"],
    "mobility_reports": ["unknown_key"],
    "search_trends": ["unknown_key", "bad_date"],
    "news_events": ["bad_date", "unplaced", "unmapped_place", "bad_goldstein"],
    "policy_responses": ["bad_date", "unmapped_country"],
}


def _known(df: DataFrame, lookup: DataFrame, left: str, right: str, flag: str) -> DataFrame:
    """Add a boolean: does ``left`` equal some ``right`` value of the lookup?"""
    values = lookup.select(F.col(right).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    marked = maybe_broadcast(values.withColumn(flag, F.lit(True)))
    joined = df.join(marked, F.col(left) == F.col("__v"), "left").drop("__v")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def reject_reasons(raw: RawTables) -> dict[str, DataFrame]:
    """Each raw table with a ``reasons`` array naming why staging drops or cannot parse a row."""
    index = raw.region_index
    crosswalk = crosswalk_frame(raw.fips_crosswalk)

    def with_reasons(df: DataFrame, conditions: dict[str, F.Column], drop: list[str]) -> DataFrame:
        reasons = F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions.items()]),
            lambda r: r.isNotNull(),
        )
        return df.withColumn("reasons", reasons).drop(*drop)

    cases = _known(raw.case_reports, index, "key", "key", "__known")
    mobility = _known(raw.mobility_reports, index, "key", "key", "__known")
    searches = _known(raw.search_trends, index, "key", "key", "__known")
    news = _known(raw.news_events, crosswalk, "ActionGeo_CountryCode", "ActionGeo_CountryCode", "__placed")
    policy = _known(raw.policy_responses, index, "CountryCode", "iso_3166_1_alpha_3", "__known")
    return {
        "case_reports": with_reasons(
            cases, {"unknown_key": ~F.col("__known"), "null_date": F.col("date").isNull()}, ["__known"]
        ),
        "mobility_reports": with_reasons(mobility, {"unknown_key": ~F.col("__known")}, ["__known"]),
        "search_trends": with_reasons(
            searches,
            {"unknown_key": ~F.col("__known"), "bad_date": ~is_valid_date("date", "yyyy-MM-dd")},
            ["__known"],
        ),
        "news_events": with_reasons(
            news,
            {
                "bad_date": ~is_valid_date("SQLDATE", "yyyyMMdd"),
                "unplaced": F.col("ActionGeo_CountryCode").isNull(),
                "unmapped_place": F.col("ActionGeo_CountryCode").isNotNull() & ~F.col("__placed"),
                "bad_goldstein": F.col("GoldsteinScale").isNotNull()
                & F.col("GoldsteinScale").try_cast("double").isNull(),
            },
            ["__placed"],
        ),
        "policy_responses": with_reasons(
            policy,
            {"bad_date": ~is_valid_date("date", "yyyyMMdd"), "unmapped_country": ~F.col("__known")},
            ["__known"],
        ),
    }


def write_rejects(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Write rejected rows per table (one row per reason) and return counts per (table, reason).

    The rows are counted in the written quarantine, so the raw tables are
    read once and repeated tasks count once.
    """
    counts = []
    for table, df in reject_reasons(raw).items():
        names = REJECT_REASONS[table]
        rejected = df.where(F.size("reasons") > 0).select("*", F.explode("reasons").alias("reason")).drop("reasons")
        write_table(rejected, f"{out_dir}/{table}", "reason", count_rows=False)
        written = read_table(spark, f"{out_dir}/{table}", schema=rejected.schema)
        found = {row["reason"]: row["count"] for row in written.groupBy("reason").count().collect()}
        counts += [(table, n, found.get(n, 0)) for n in names]
    return spark.createDataFrame(counts, "table string, reason string, rows bigint")


def staging_rejects(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of rows staging drops or cannot parse; the rows go to a quarantine folder."""
    out = out_dir or new_work_dir(spark, "quarantine")
    return write_rejects(spark, RawTables(spark, raw_dir), out)


# --------------------------------------------------------------------------- the same results in SQL

CHECK_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{",".join(keys)}' AS key_columns,
        count(*) FILTER (WHERE rows > 1) AS duplicate_keys, CAST(coalesce(sum(rows) - count(*), 0) AS BIGINT),
        count(*) FILTER (WHERE versions > 1) AS conflicting_keys
        FROM (SELECT {", ".join(keys)}, sum(n) AS rows, count(*) AS versions
              FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY {", ".join(keys)})"""
    for t, keys in NATURAL_KEYS.items()
)

CHECK_VALUE_RANGES_SQL = " UNION ALL ".join(
    [
        f"""SELECT 'policy_responses' AS "table", '{c}' AS "column", {lo} AS min_allowed, {hi} AS max_allowed,
            count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS violations FROM policy_responses"""
        for c, lo, hi in POLICY_RANGES
    ]
    + [
        """SELECT 'region_index', 'aggregation_level', 0.0, 2.0,
           count(*) FILTER (WHERE aggregation_level IS NOT NULL AND (TRY_CAST(aggregation_level AS INTEGER) IS NULL
                            OR TRY_CAST(aggregation_level AS INTEGER) NOT BETWEEN 0 AND 2)) FROM region_index"""
    ]
)

CHECK_FOREIGN_KEYS_SQL = (
    "WITH clean AS (" + STAGE_CROSSWALK_SQL + ") "
    + " UNION ALL ".join(
        f"""SELECT '{t}' AS "table", '{c}' AS "column", count(*) AS orphan_rows, count(DISTINCT {c}) AS orphan_values
            FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {ref} FROM {lookup} WHERE {ref} IS NOT NULL)"""
        for t, c, lookup, ref in (
            ("case_reports", "key", "region_index", "key"),
            ("mobility_reports", "key", "region_index", "key"),
            ("search_trends", "key", "region_index", "key"),
            ("policy_responses", "RegionCode", "region_index", "key"),
            ("policy_responses", "CountryCode", "region_index", "iso_3166_1_alpha_3"),
            ("news_events", "ActionGeo_CountryCode", "clean", "ActionGeo_CountryCode"),
        )
    )
)

CASES_TOTALS_CONSISTENCY_SQL = """
WITH v AS (SELECT DISTINCT * FROM case_reports WHERE date IS NOT NULL),
d AS (SELECT key, date, count(*) = 1 AS clean, max(total_confirmed) AS total, max(new_confirmed) AS new
      FROM v GROUP BY key, date)
SELECT cur.key,
       count(*) FILTER (WHERE cur.clean AND prev.clean AND cur.total IS NOT NULL AND prev.total IS NOT NULL
                        AND cur.new IS NOT NULL) AS checked_days,
       count(*) FILTER (WHERE cur.clean AND prev.clean AND cur.total IS NOT NULL AND prev.total IS NOT NULL
                        AND cur.new IS NOT NULL AND CAST(cur.total AS BIGINT) - prev.total <> cur.new) AS mismatches
FROM d cur LEFT JOIN d prev ON cur.key = prev.key AND prev.date = cur.date - 1
GROUP BY cur.key
"""

STAGING_REJECTS_SQL = (
    "WITH clean AS (" + STAGE_CROSSWALK_SQL + """),
ix AS (SELECT key FROM region_index), a3 AS (SELECT iso_3166_1_alpha_3 AS a3 FROM region_index)
SELECT 'case_reports' AS "table", 'unknown_key' AS reason, count(*) FILTER (WHERE key NOT IN (SELECT key FROM ix) OR key IS NULL) AS rows FROM case_reports
UNION ALL SELECT 'case_reports', 'null_date', count(*) FILTER (WHERE date IS NULL) FROM case_reports
UNION ALL SELECT 'mobility_reports', 'unknown_key', count(*) FILTER (WHERE key NOT IN (SELECT key FROM ix) OR key IS NULL) FROM mobility_reports
UNION ALL SELECT 'search_trends', 'unknown_key', count(*) FILTER (WHERE key NOT IN (SELECT key FROM ix) OR key IS NULL) FROM search_trends
UNION ALL SELECT 'search_trends', 'bad_date', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)) FROM search_trends
UNION ALL SELECT 'news_events', 'bad_date', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(SQLDATE, '[0-9]{8}') AND try_strptime(SQLDATE, '%Y%m%d') IS NOT NULL, false)) FROM news_events
UNION ALL SELECT 'news_events', 'unplaced', count(*) FILTER (WHERE ActionGeo_CountryCode IS NULL) FROM news_events
UNION ALL SELECT 'news_events', 'unmapped_place', count(*) FILTER (WHERE ActionGeo_CountryCode IS NOT NULL AND ActionGeo_CountryCode NOT IN (SELECT ActionGeo_CountryCode FROM clean)) FROM news_events
UNION ALL SELECT 'news_events', 'bad_goldstein', count(*) FILTER (WHERE GoldsteinScale IS NOT NULL AND TRY_CAST(GoldsteinScale AS DOUBLE) IS NULL) FROM news_events
UNION ALL SELECT 'policy_responses', 'bad_date', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false)) FROM policy_responses
UNION ALL SELECT 'policy_responses', 'unmapped_country', count(*) FILTER (WHERE CountryCode IS NULL OR CountryCode NOT IN (SELECT a3 FROM a3 WHERE a3 IS NOT NULL)) FROM policy_responses
"""
)
