"""Schemas, column lists and fixed vocabularies of the raw and staged tables.

The raw delimited files carry no reliable header (the policy file's header has
spaces in its names), so the typed readers bind these schemas by position.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# File names of the raw inputs inside a raw folder, one Parquet file each.
RAW_TABLES = (
    "region_index",
    "case_reports",
    "mobility_reports",
    "search_trends",
    "news_events",
    "policy_responses",
    "fips_crosswalk",
    "event_codes",
)
# With the lookup that only the news per state reads.
ALL_TABLES = (*RAW_TABLES, "adm1_crosswalk")

CASE_NEW = ["new_confirmed", "new_deceased", "new_recovered", "new_tested"]
CASE_TOTAL = ["total_confirmed", "total_deceased", "total_recovered", "total_tested"]
CASE_MEASURES = CASE_NEW + CASE_TOTAL

MOBILITY_MEASURES = [
    "mobility_retail_and_recreation",
    "mobility_grocery_and_pharmacy",
    "mobility_parks",
    "mobility_transit_stations",
    "mobility_workplaces",
    "mobility_residential",
]

CASES_DDL = "date date, key string, " + ", ".join(f"{c} int" for c in CASE_MEASURES)
MOBILITY_DDL = "date date, key string, " + ", ".join(f"{c} int" for c in MOBILITY_MEASURES)

# The 58 columns of a daily news export file, in file order.
NEWS_COLUMNS = [
    ("GLOBALEVENTID", "bigint"), ("SQLDATE", "string"), ("MonthYear", "int"), ("Year", "int"),
    ("FractionDate", "string"),
    ("Actor1Code", "string"), ("Actor1Name", "string"), ("Actor1CountryCode", "string"),
    ("Actor1KnownGroupCode", "string"), ("Actor1EthnicCode", "string"), ("Actor1Religion1Code", "string"),
    ("Actor1Religion2Code", "string"), ("Actor1Type1Code", "string"), ("Actor1Type2Code", "string"),
    ("Actor1Type3Code", "string"),
    ("Actor2Code", "string"), ("Actor2Name", "string"), ("Actor2CountryCode", "string"),
    ("Actor2KnownGroupCode", "string"), ("Actor2EthnicCode", "string"), ("Actor2Religion1Code", "string"),
    ("Actor2Religion2Code", "string"), ("Actor2Type1Code", "string"), ("Actor2Type2Code", "string"),
    ("Actor2Type3Code", "string"),
    ("IsRootEvent", "string"), ("EventCode", "string"), ("EventBaseCode", "string"),
    ("EventRootCode", "string"), ("QuadClass", "string"), ("GoldsteinScale", "string"),
    ("NumMentions", "int"), ("NumSources", "int"), ("NumArticles", "int"), ("AvgTone", "double"),
    ("Actor1Geo_Type", "string"), ("Actor1Geo_FullName", "string"), ("Actor1Geo_CountryCode", "string"),
    ("Actor1Geo_ADM1Code", "string"), ("Actor1Geo_Lat", "string"), ("Actor1Geo_Long", "string"),
    ("Actor1Geo_FeatureID", "string"),
    ("Actor2Geo_Type", "string"), ("Actor2Geo_FullName", "string"), ("Actor2Geo_CountryCode", "string"),
    ("Actor2Geo_ADM1Code", "string"), ("Actor2Geo_Lat", "string"), ("Actor2Geo_Long", "string"),
    ("Actor2Geo_FeatureID", "string"),
    ("ActionGeo_Type", "string"), ("ActionGeo_FullName", "string"), ("ActionGeo_CountryCode", "string"),
    ("ActionGeo_ADM1Code", "string"), ("ActionGeo_Lat", "string"), ("ActionGeo_Long", "string"),
    ("ActionGeo_FeatureID", "string"),
    ("DATEADDED", "string"), ("SOURCEURL", "string"),
]
NEWS_DDL = ", ".join(f"{n} {t}" for n, t in NEWS_COLUMNS)

# Policy measures: 26 ordinal levels and flags narrowed to integers, four money
# amounts and four main indices kept as doubles.
POLICY_ORDINALS = [
    "C1_School_closing", "C1_Flag", "C2_Workplace_closing", "C2_Flag",
    "C3_Cancel_public_events", "C3_Flag", "C4_Restrictions_on_gatherings", "C4_Flag",
    "C5_Close_public_transport", "C5_Flag", "C6_Stay_at_home_requirements", "C6_Flag",
    "C7_Restrictions_on_internal_movement", "C7_Flag", "C8_International_travel_controls",
    "E1_Income_support", "E1_Flag", "E2_Debt_contract_relief",
    "H1_Public_information_campaigns", "H1_Flag", "H2_Testing_policy", "H3_Contact_tracing",
    "H6_Facial_Coverings", "H6_Flag", "H7_Vaccination_policy", "H7_Flag",
]
POLICY_MONEY = [
    "E3_Fiscal_measures", "E4_International_support",
    "H4_Emergency_investment_in_healthcare", "H5_Investment_in_vaccines",
]
POLICY_INDICES = [
    "StringencyIndex", "GovernmentResponseIndex", "ContainmentHealthIndex", "EconomicSupportIndex",
]
POLICY_MEASURES = POLICY_ORDINALS + POLICY_MONEY + POLICY_INDICES

# The 49 columns of the policy file, in file order.
POLICY_FILE_COLUMNS = [
    ("CountryName", "string"), ("CountryCode", "string"), ("RegionName", "string"),
    ("RegionCode", "string"), ("Jurisdiction", "string"), ("date", "string"),
] + [(c, "double") for c in [
    "C1_School_closing", "C1_Flag", "C2_Workplace_closing", "C2_Flag",
    "C3_Cancel_public_events", "C3_Flag", "C4_Restrictions_on_gatherings", "C4_Flag",
    "C5_Close_public_transport", "C5_Flag", "C6_Stay_at_home_requirements", "C6_Flag",
    "C7_Restrictions_on_internal_movement", "C7_Flag", "C8_International_travel_controls",
    "E1_Income_support", "E1_Flag", "E2_Debt_contract_relief", "E3_Fiscal_measures",
    "E4_International_support", "H1_Public_information_campaigns", "H1_Flag",
    "H2_Testing_policy", "H3_Contact_tracing", "H4_Emergency_investment_in_healthcare",
    "H5_Investment_in_vaccines", "H6_Facial_Coverings", "H6_Flag", "H7_Vaccination_policy",
    "H7_Flag", "M1_Wildcard", "ConfirmedCases", "ConfirmedDeaths",
    "StringencyIndex", "StringencyIndexForDisplay", "StringencyLegacyIndex",
    "StringencyLegacyIndexForDisplay", "GovernmentResponseIndex",
    "GovernmentResponseIndexForDisplay", "ContainmentHealthIndex",
    "ContainmentHealthIndexForDisplay", "EconomicSupportIndex", "EconomicSupportIndexForDisplay",
]]
POLICY_DDL = ", ".join(f"{n} {t}" for n, t in POLICY_FILE_COLUMNS)

# News columns kept by staging, in output order, around the derived ones.
NEWS_STAGED_COLUMNS = [
    "GLOBALEVENTID", "date", "month", "year",
    "Actor1Code", "Actor1Name", "Actor1CountryCode",
    "Actor2Code", "Actor2Name", "Actor2CountryCode",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    "ActionGeo_Type", "ActionGeo_CountryCode", "ActionGeo_ADM1Code", "SOURCEURL",
    "covid", "country_code",
]

# The sixteen per-country daily news measures of the daily fact.
NEWS_MEASURES = (
    [f"gd_{m}_general" for m in ("events", "nummentions", "numsources", "numarticles", "avgtone", "gtscale")]
    + [f"gd_{m}_covid" for m in ("events", "nummentions", "numsources", "numarticles", "avgtone", "gtscale")]
    + [f"gd_{m}_covid_perc" for m in ("events", "nummentions", "numsources", "numarticles")]
)

SEARCH_PREFIX = "search_trends_"

# Words whose presence in a source URL marks a news event as being about the
# epidemic; matched as substrings.
TOPIC_KEYWORDS = ("covid", "corona", "virus")

# Symptom groups: symptoms searched when ill with the disease, and symptoms of
# lockdown stress.  Every other symptom is "other".  Matching is exact.
COVID_SYMPTOMS = (
    "fever", "chills", "cough", "shortness_of_breath", "shallow_breathing", "fatigue",
    "headache", "sore_throat", "throat_irritation", "nasal_congestion", "nausea",
    "vomiting", "diarrhea",
)
LOCKDOWN_SYMPTOMS = (
    "sleep_deprivation", "sleep_disorder", "anxiety", "generalized_anxiety_disorder",
    "panic_attack", "depression", "major_depressive_disorder",
)

# Documented value ranges of the policy measures (raw, before narrowing).
POLICY_RANGES = (
    [(c, 0.0, 3.0) for c in [
        "C1_School_closing", "C2_Workplace_closing", "C3_Cancel_public_events",
        "C4_Restrictions_on_gatherings", "C5_Close_public_transport",
        "C6_Stay_at_home_requirements", "C7_Restrictions_on_internal_movement",
        "C8_International_travel_controls",
    ]]
    + [(c, 0.0, 2.0) for c in [
        "E1_Income_support", "E2_Debt_contract_relief",
        "H1_Public_information_campaigns", "H3_Contact_tracing",
    ]]
    + [("H2_Testing_policy", 0.0, 3.0), ("H6_Facial_Coverings", 0.0, 4.0), ("H7_Vaccination_policy", 0.0, 5.0)]
    + [(c, 0.0, 1.0) for c in [
        "C1_Flag", "C2_Flag", "C3_Flag", "C4_Flag", "C5_Flag", "C6_Flag", "C7_Flag",
        "E1_Flag", "H1_Flag", "H6_Flag", "H7_Flag",
    ]]
    + [(c, 0.0, 100.0) for c in POLICY_INDICES]
)

# Columns of every quality report.
REPORT_DDL = "check string, table string, column string, expected bigint, actual bigint, passed boolean"


def struct_type(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
