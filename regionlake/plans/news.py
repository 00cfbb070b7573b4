"""News analyses: tone, topic share, hosts, lateness, labels, sketches and actor networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.functions.dates import parse_date
from regionlake.functions.text import trim_code, url_host
from regionlake.operators.graph import connected_components, pagerank
from regionlake.operators.joins import lookup_join, unmatched
from regionlake.operators.news_metrics import news_measures
from regionlake.operators.profiling import top_k
from regionlake.operators.sketches import approx_distinct, approx_median, heavy_hitters
from regionlake.plans.staging import STAGE_CROSSWALK_SQL, STAGE_NEWS_SQL, crosswalk_frame
from regionlake.plans.warehouse import NEWS_MEASURES_SQL, Warehouse
from regionlake.schemas import NEWS_MEASURES
from regionlake.sources.tables import RawTables


def tone_by_root_frame(news: DataFrame) -> DataFrame:
    """Per (country, root event class): distinct events, mean tone and mean Goldstein score."""
    return news.groupBy("country_code", "EventRootCode").agg(
        F.count_distinct("GLOBALEVENTID").cast("bigint").alias("events"),
        F.avg("AvgTone").alias("mean_tone"),
        F.avg("GoldsteinScale").alias("mean_goldstein"),
    )


def news_tone_by_root(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tone_by_root_frame(Warehouse(spark, raw_dir).news)


def topic_share_frame(news: DataFrame) -> DataFrame:
    """Per country over the whole period: distinct events, distinct topic events and their share.

    Grouping by event id first replaces two distinct counts (which would
    duplicate every row) with two plain counts.
    """
    per_event = news.groupBy("country_code", "GLOBALEVENTID").agg(F.max("covid").alias("topic"))
    counts = per_event.groupBy("country_code").agg(
        F.count("GLOBALEVENTID").cast("bigint").alias("events"),
        F.count(F.when(F.col("topic"), F.col("GLOBALEVENTID"))).cast("bigint").alias("topic_events"),
    )
    return counts.withColumn("share", F.try_divide(F.col("topic_events").cast("double"), F.col("events").cast("double")))


def news_topic_share_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return topic_share_frame(Warehouse(spark, raw_dir).news)


def news_top_domains(spark: SparkSession, raw_dir: str, k: int = 20) -> DataFrame:
    """The hosts that published the most news events, ranked 1..k."""
    news = RawTables(spark, raw_dir).news_events
    hosts = news.select(url_host("SOURCEURL").alias("host")).where(F.col("host").isNotNull())
    return top_k(hosts, "host", k, "events")


NEWS_TOP_DOMAINS_SQL = """
WITH h AS (
  SELECT lower(regexp_extract(SOURCEURL, '://([^/?#]*)', 1)) AS host FROM news_events
  WHERE SOURCEURL IS NOT NULL AND strpos(SOURCEURL, '://') > 0
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, host) AS INTEGER) AS rank, host, count(*) AS events
FROM h GROUP BY host ORDER BY events DESC, host LIMIT 20
"""


def news_approx_top_domains(spark: SparkSession, raw_dir: str, min_share: float = 0.01) -> DataFrame:
    """Hosts carrying at least ``min_share`` of news events, with approximate counts."""
    news = RawTables(spark, raw_dir).news_events
    hosts = news.select(url_host("SOURCEURL").alias("host"))
    return heavy_hitters(hosts, "host", min_share)


LATE_BUCKETS = ["0", "1", "2-7", "8-30", "31+", "negative", "invalid"]


def late_events_frame(news: DataFrame) -> DataFrame:
    """Events per lateness bucket: days from the event day to the file day."""
    lag = F.datediff(parse_date("DATEADDED", "yyyyMMdd"), parse_date("SQLDATE", "yyyyMMdd"))
    bucket = (
        F.when(lag.isNull(), "invalid")
        .when(lag < 0, "negative")
        .when(lag == 0, "0")
        .when(lag == 1, "1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .otherwise("31+")
    )
    counts = news.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    buckets = news.sparkSession.createDataFrame([(b,) for b in LATE_BUCKETS], "lag_bucket string")
    return buckets.join(counts, "lag_bucket", "left").select(
        "lag_bucket", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def news_late_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return late_events_frame(RawTables(spark, raw_dir).news_events)


def event_labels_frame(news: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Events per event code, labelled with the code table's description(s)."""
    counts = news.where(F.col("EventCode").isNotNull()).groupBy("EventCode").agg(
        F.count(F.lit(1)).cast("bigint").alias("events")
    )
    labels = event_codes.groupBy(F.col("CAMEOEVENTCODE").alias("EventCode")).agg(
        F.array_join(F.array_sort(F.collect_set("EVENTDESCRIPTION")), " | ").alias("label")
    )
    return lookup_join(counts, labels, "EventCode", "left").select("EventCode", "events", "label")


def news_event_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return event_labels_frame(raw.news_events, raw.event_codes)


def news_approx_distinct_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct events per (country, event day) from mergeable sketches."""
    news = Warehouse(spark, raw_dir).news
    return news.groupBy(F.col("country_code").alias("regionId"), "date").agg(
        approx_distinct("GLOBALEVENTID").alias("approx_events")
    )


def search_trend_approx_median(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per symptom: exact count of values and an approximate median over all regions and days."""
    searches = Warehouse(spark, raw_dir).searches
    return searches.groupBy("symptom").agg(
        F.count("search_trend").cast("bigint").alias("values"),
        approx_median("search_trend").alias("approx_median"),
    )


def news_subnational_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The sixteen news measures per country, first-level administrative code and event day.

    Events are placed in a state by their action location's ADM1 code, also
    where the region index has no such state; :func:`news_state_feed` has the
    index's own keys.
    """
    news = Warehouse(spark, raw_dir).news.withColumnRenamed("ActionGeo_ADM1Code", "adm1_code")
    measures = news_measures(news.where(F.col("adm1_code").isNotNull()), ("country_code", "adm1_code", "date"))
    return measures.select("country_code", "adm1_code", "date", *NEWS_MEASURES)


def state_codes_frame(adm1_crosswalk: DataFrame, index: DataFrame) -> DataFrame:
    """Each first-level place code with the index states it names; pairs count once, codes lose white space around them."""
    states = index.where(F.col("aggregation_level") == "1").select(F.col("key").alias("regionId"))
    codes = adm1_crosswalk.select(trim_code("adm1_code").alias("ActionGeo_ADM1Code"), trim_code("region_key").alias("regionId"))
    return lookup_join(codes.distinct(), states.distinct(), "regionId", "left_semi")


def news_state_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The sixteen news measures per state of the region index and event day; a state's codes are pooled."""
    wh = Warehouse(spark, raw_dir)
    codes = state_codes_frame(wh.raw.adm1_crosswalk, wh.raw.region_index)
    placed = lookup_join(wh.news, codes, "ActionGeo_ADM1Code", "inner")
    return news_measures(placed, ("regionId", "date")).select("regionId", "date", *NEWS_MEASURES)


NEWS_STATE_FEED_SQL = NEWS_MEASURES_SQL.replace("{staged}", r"""
SELECT n.* REPLACE (c.region AS country_code)
FROM (""" + STAGE_NEWS_SQL + r""") n JOIN (
  SELECT DISTINCT regexp_replace(adm1_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS code,
         regexp_replace(region_key, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS region
  FROM adm1_crosswalk) c ON n.ActionGeo_ADM1Code = c.code
WHERE c.region IN (SELECT key FROM region_index WHERE aggregation_level = '1')
""")


def country_name(c: str | Column) -> Column:
    """A country's name as it is compared: in lower case, without white space at its ends; NULL if nothing is left."""
    name = F.lower(trim_code(c))
    return F.when(name != "", name)


def likeness(one: Column, two: Column) -> Column:
    """1 for equal names, less by the share of characters that have to be inserted, deleted or replaced."""
    return 1 - F.levenshtein(one, two) / F.greatest(F.length(one), F.length(two))


def place_code_suggestions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A country for every news place code that the crosswalk can't translate, by the likeness of names, with a score.

    A place names its country after the last comma.  Each code is compared
    with every country that the crosswalk or the region index knows; there are
    only as many of these as countries in the world, so they travel with the
    plan as one list.
    """
    raw = RawTables(spark, raw_dir)
    listed = raw.fips_crosswalk.select(country_name("country_name").alias("name"), trim_code("iso_3166_1").alias("code"))
    indexed = raw.region_index.select(country_name("country_name").alias("name"), trim_code("country_code").alias("code"))
    known = listed.union(indexed).dropna().distinct().collect()

    lost = unmatched(raw.news_events, crosswalk_frame(raw.fips_crosswalk), "ActionGeo_CountryCode", "ActionGeo_CountryCode")
    named = lost.select(F.col("ActionGeo_CountryCode").alias("fips_code"), country_name(F.substring_index("ActionGeo_FullName", ",", -1)).alias("name"))
    counted = named.groupBy("fips_code", "name").agg(F.count(F.lit(1)).alias("rows"))
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("rows"), "name")))
    codes = counted.groupBy("fips_code").agg(F.sum("rows").alias("events"), usual["name"].alias("place_name"))

    pairs = [F.struct(F.lit(row["name"]).alias("name"), F.lit(row["code"]).alias("code")) for row in known]
    if not pairs:
        return codes.select("*", F.lit(None).cast("string").alias("country_code"), F.lit(None).cast("double").alias("score"))
    scored = F.transform(F.array(*pairs), lambda pair: F.struct((-likeness(F.col("place_name"), pair["name"])).alias("unlike"), pair["code"].alias("code")))
    best = codes.withColumn("best", F.when(F.col("place_name").isNotNull(), F.array_min(scored)))
    return best.select("fips_code", "events", "place_name", F.col("best.code").alias("country_code"), (-F.col("best.unlike")).alias("score"))


PLACE_CODE_SUGGESTIONS_SQL = r"""
WITH clean AS (""" + STAGE_CROSSWALK_SQL + r"""),
tidy AS (
  SELECT NULLIF(lower(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS name,
         regexp_replace(code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS code
  FROM (SELECT country_name AS name, iso_3166_1 AS code FROM fips_crosswalk UNION SELECT country_name, country_code FROM region_index)),
lost AS (
  SELECT ActionGeo_CountryCode AS fips_code,
         NULLIF(lower(regexp_replace(string_split(ActionGeo_FullName, ',')[-1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS name
  FROM news_events WHERE ActionGeo_CountryCode IS NOT NULL AND ActionGeo_CountryCode NOT IN (SELECT ActionGeo_CountryCode FROM clean)),
names AS (SELECT * FROM (SELECT fips_code, name, count(*) AS n FROM lost WHERE name IS NOT NULL GROUP BY fips_code, name)
          QUALIFY row_number() OVER (PARTITION BY fips_code ORDER BY n DESC, name) = 1),
scored AS (
  SELECT n.fips_code, n.name AS place_name, t.code,
         1 - levenshtein(n.name, t.name) / greatest(length(n.name), length(t.name)) AS score
  FROM names n, tidy t WHERE t.name IS NOT NULL AND t.code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n.fips_code ORDER BY score DESC, t.code) = 1)
SELECT l.fips_code, count(*) AS events, any_value(s.place_name) AS place_name, any_value(s.code) AS country_code, any_value(s.score) AS score
FROM lost l LEFT JOIN scored s USING (fips_code) GROUP BY l.fips_code
"""


def actor_links(news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Actor-country nodes and directed, weighted links between different countries."""
    a, b = F.col("Actor1CountryCode"), F.col("Actor2CountryCode")
    nodes = news.select(a.alias("node")).unionByName(news.select(b.alias("node"))).where(F.col("node").isNotNull()).distinct()
    edges = news.where(a.isNotNull() & b.isNotNull() & (a != b)).groupBy(a.alias("src"), b.alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    return nodes, edges


def actor_country_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected clusters of actor countries that appear together in events."""
    nodes, edges = actor_links(RawTables(spark, raw_dir).news_events)
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("country"), "component", "size")


def actor_country_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """PageRank of actor countries in the network of who acts on whom."""
    nodes, edges = actor_links(RawTables(spark, raw_dir).news_events)
    return pagerank(nodes, edges).select(F.col("node").alias("country"), "rank")


# --------------------------------------------------------------------------- the same results in SQL

NEWS_TONE_BY_ROOT_SQL = (
    "SELECT country_code, EventRootCode, count(DISTINCT GLOBALEVENTID) AS events, avg(AvgTone), "
    "avg(GoldsteinScale) FROM (" + STAGE_NEWS_SQL + ") GROUP BY country_code, EventRootCode"
)

NEWS_TOPIC_SHARE_BY_COUNTRY_SQL = (
    "SELECT country_code, count(DISTINCT GLOBALEVENTID) AS events, "
    "count(DISTINCT GLOBALEVENTID) FILTER (WHERE covid) AS topic_events, "
    "CAST(count(DISTINCT GLOBALEVENTID) FILTER (WHERE covid) AS DOUBLE) / NULLIF(count(DISTINCT GLOBALEVENTID), 0) "
    "FROM (" + STAGE_NEWS_SQL + ") GROUP BY country_code"
)

NEWS_LATE_EVENTS_SQL = """
WITH d AS (
  SELECT CASE WHEN regexp_full_match(SQLDATE, '[0-9]{8}') THEN CAST(try_strptime(SQLDATE, '%Y%m%d') AS DATE) END AS ev,
         CASE WHEN regexp_full_match(DATEADDED, '[0-9]{8}') THEN CAST(try_strptime(DATEADDED, '%Y%m%d') AS DATE) END AS fd
  FROM news_events),
b AS (SELECT CASE WHEN ev IS NULL OR fd IS NULL THEN 'invalid'
                  WHEN fd - ev < 0 THEN 'negative' WHEN fd - ev = 0 THEN '0' WHEN fd - ev = 1 THEN '1'
                  WHEN fd - ev <= 7 THEN '2-7' WHEN fd - ev <= 30 THEN '8-30' ELSE '31+' END AS lag_bucket FROM d),
names AS (SELECT unnest(['0', '1', '2-7', '8-30', '31+', 'negative', 'invalid']) AS lag_bucket)
SELECT names.lag_bucket, count(b.lag_bucket) AS events FROM names LEFT JOIN b ON names.lag_bucket = b.lag_bucket
GROUP BY names.lag_bucket
"""

NEWS_EVENT_LABELS_SQL = """
WITH c AS (SELECT EventCode, count(*) AS events FROM news_events WHERE EventCode IS NOT NULL GROUP BY EventCode),
l AS (SELECT CAMEOEVENTCODE AS code, string_agg(DISTINCT EVENTDESCRIPTION, ' | ' ORDER BY EVENTDESCRIPTION) AS label
      FROM event_codes GROUP BY CAMEOEVENTCODE)
SELECT c.EventCode, c.events, l.label FROM c LEFT JOIN l ON c.EventCode = l.code
"""

NEWS_UNMATCHED_PLACES_SQL = (
    "WITH clean AS (" + STAGE_CROSSWALK_SQL + ") SELECT ActionGeo_CountryCode AS fips_code, count(*) AS events "
    "FROM news_events n WHERE ActionGeo_CountryCode IS NOT NULL AND ActionGeo_CountryCode NOT IN "
    "(SELECT ActionGeo_CountryCode FROM clean) GROUP BY ActionGeo_CountryCode"
)

ACTOR_COUNTRY_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT node FROM (SELECT Actor1CountryCode AS node FROM news_events
                             UNION ALL SELECT Actor2CountryCode FROM news_events) WHERE node IS NOT NULL),
links AS (
  SELECT DISTINCT a, b FROM (
    SELECT Actor1CountryCode AS a, Actor2CountryCode AS b FROM news_events
    UNION ALL SELECT Actor2CountryCode, Actor1CountryCode FROM news_events)
  WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT reach.node, links.b FROM reach JOIN links ON reach.other = links.a),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS country, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
