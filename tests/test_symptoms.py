"""The stored search fact takes in new symptoms and keeps the ids of known ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regionlake.plans import staging, symptoms, warehouse
from regionlake.plans.symptoms import SearchStore, refresh_searches
from regionlake.plans.warehouse import Warehouse
from regionlake.sources.sinks import write_table

WIDE = "key string, date string, search_trends_cough string, search_trends_acne string"
NEW = "search_trends_anxiety string, search_trends_bruise string"


@pytest.fixture(scope="module")
def keys(spark):
    return spark.createDataFrame([("DE", "DE"), ("FR_A", "FR")], "key string, country_code string")


@pytest.fixture(scope="module")
def whole(spark):
    rows = [("DE", "2020-01-01", "1.5", None, "3", "4"), ("DE", "2020-01-01", "1.5", None, "3", "4"),
            ("FR_A", None, "2", "5", None, "x"), ("XX", "2020-01-01", "9", "9", "9", "9")]
    return spark.createDataFrame(rows, f"{WIDE}, {NEW}")


def ids(store) -> dict[str, int]:
    return {row["symptom"]: row["id"] for row in store.symptoms().collect()}


def contents(store) -> list[str]:
    return sorted(map(str, store.fact().collect()))


def test_known_ids_stay(spark, scratch, keys, whole):
    store = SearchStore(spark, scratch)
    store.take_in_symptoms(whole.drop("search_trends_anxiety", "search_trends_bruise"), keys)
    assert ids(store) == {"acne": 1, "cough": 2}
    first = contents(store)

    report = {row["symptom"]: tuple(row)[2:] for row in refresh_searches(store, whole, keys).collect()}
    assert ids(store) == {"acne": 1, "cough": 2, "anxiety": 3, "bruise": 4}
    assert report == {
        "acne": ("other", False, 3, 1), "cough": ("covid", False, 3, 3),
        "anxiety": ("lockdown", True, 3, 2), "bruise": ("other", True, 3, 2),
    }
    assert set(first) < set(contents(store))

    after = contents(store)
    assert refresh_searches(store, whole, keys).where("is_new").isEmpty()
    assert contents(store) == after and store.loads() == 2


def test_rows_equal_a_whole_build(spark, scratch, small_raw_dir):
    built = Warehouse(spark, small_raw_dir)
    wide = built.raw.search_trends
    store = SearchStore(spark, scratch)
    store.take_in_symptoms(wide.select(*wide.columns[:40]), built.region_keys)
    store.take_in_symptoms(wide, built.region_keys)
    one, two = (fact.drop("id", "symptomId") for fact in (store.fact(), built.fact_searches))
    assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()
    known = store.symptoms().select("symptom", F.col("id").alias("symptomId"))
    assert store.fact().join(known, ["symptom", "symptomId"], "left_anti").isEmpty()


def test_a_stopped_load_never_happened(spark, scratch, keys, whole, monkeypatch):
    store = SearchStore(spark, scratch)
    store.take_in_symptoms(whole.drop("search_trends_anxiety"), keys)
    before, write = contents(store), symptoms.write_table

    def stop_at_symptoms(df, path, *args, **kwargs):
        if "/symptoms/" in path:
            raise KeyboardInterrupt
        write(df, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(symptoms, "write_table", stop_at_symptoms)
        with pytest.raises(KeyboardInterrupt):
            store.take_in_symptoms(whole, keys)
    assert contents(store) == before
    store.take_in_symptoms(whole, keys)
    assert store.fact().where("symptom = 'anxiety'").count() == 3
    assert len(contents(store)) == len(before) + 3


def test_no_symptoms_give_an_empty_fact(spark, scratch, keys, whole):
    store = SearchStore(spark, scratch)
    assert refresh_searches(store, whole.select("key", "date"), keys).isEmpty()
    assert store.fact().isEmpty()


def test_staged_rows_are_not_moved_again(spark, scratch, small_raw_dir, monkeypatch):
    """Moved by country, all rows of a country that one task read would meet in one task again."""
    written = {}

    def spy(df, path, *args, **kwargs):
        written[path.rsplit("/", 1)[1]] = kwargs.get("rebalance", True)
        return write_table(df, path, *args, **kwargs)

    for module in (symptoms, warehouse):
        monkeypatch.setattr(module, "write_table", spy)
    warehouse.run_warehouse(spark, small_raw_dir, out_dir=scratch)
    searches = staging.read_staged(spark, f"{scratch}/staged", "searches")
    SearchStore(spark, f"{scratch}/store").add(searches, ["cough"])
    assert not written["fact_searches"] and not written["load=1"]
