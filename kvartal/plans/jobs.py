"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds `listing_log.parquet`, `listing_pages.parquet`,
`location_dim_current.parquet` and `property_dim_current.parquet`. Every job
reads the whole tables and returns a lazy DataFrame; jobs whose contract
includes writing (CSV exports, store appends, streams) write under a fresh
run folder beneath the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.operators import clean as C
from kvartal.operators import features, history, identity, offers
from kvartal.operators import logs as L
from kvartal.operators import market as M
from kvartal.operators import profile as P
from kvartal.operators import warehouse as W
from kvartal.operators.ingest import known_ids
from kvartal.plans import cleaning as PL
from kvartal.plans import clusters
from kvartal.plans import price_model as PM
from kvartal.plans.pages import ingest_crawl_batch
from kvartal.plans.storage import materialize, path_exists, work_dir
from kvartal.sources.tables import (
    log_from_dir,
    read_listing_log,
    read_location_dim,
    read_property_dim,
    table_path,
)


def _clean(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The cleaned listings of a folder; the log is read for the given columns alone, if any."""
    return PL.clean_listings(log_from_dir(spark, data_dir), columns=columns or None)


def _sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return PL.sales(_clean(spark, data_dir, "listing_type", *columns))


# ---- cleaning ---------------------------------------------------------------


def basic_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short cleaning job: sparse columns, duplicates, null prices, USD, housing, rooms.

    The rows before and after each step are written next to the cleaned table.
    """
    counted, counts = PL.counted_etl(log_from_dir(spark, data_dir))
    clean = materialize(counted, "basic_etl")
    rows = [c.get["rows"] for _, c in counts]
    steps = [(i, name, before, after) for i, ((name, _), before, after) in enumerate(zip(counts[1:], rows, rows[1:], strict=False), 1)]
    audit = spark.createDataFrame(steps, "step int, name string, rows_before long, rows_after long")
    materialize(audit, "basic_etl_steps")
    return clean


def clean_listings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The 51-column analysis table, with both views and the step audit written as CSV.

    The cleaned table is written once, the analysis and warehouse views
    are exported as headed CSV and the rows removed by each step are recorded
    next to them (under `output_dir`, else a fresh run folder).
    """
    from kvartal.sources.csv import export_csv

    out = output_dir or work_dir(spark, "clean_listings")
    log = log_from_dir(spark, data_dir)
    clean = materialize(_clean(spark, data_dir), "clean_listings")
    export_csv(C.analysis_view(clean), f"{out}/analysis")
    export_csv(C.warehouse_view(clean), f"{out}/warehouse")
    export_csv(PL.stage_audit(log), f"{out}/stage_audit")
    return C.analysis_view(clean)


def clean_listings_warehouse_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, *S.WAREHOUSE_COLUMNS)


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.stage_audit(log_from_dir(spark, data_dir))


# ---- warehouse ----------------------------------------------------------------


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse view, written once: the star loads read it several times."""
    return materialize(_clean(spark, data_dir, *S.WAREHOUSE_COLUMNS), "warehouse_view")


def _load_dimension(spark: SparkSession, view: DataFrame, name: str, current: DataFrame, warehouse: str) -> DataFrame:
    """Create the stored dimension from `current` if missing, append the view's new members, return all of it."""
    path = f"{warehouse}/{name}"
    if not path_exists(spark, path):
        current.write.parquet(path)
    stored = spark.read.schema(current.schema).parquet(path)
    load = W.location_dim_load if name == "location_dim" else W.property_dim_load
    W.append_new(load(view, stored), path, W.STAR_KEYS[name])
    return spark.read.schema(current.schema).parquet(path)


def _load_location(spark: SparkSession, data_dir: str, view: DataFrame, warehouse: str) -> DataFrame:
    current = read_location_dim(spark, table_path(data_dir, "location_dim_current"))
    return _load_dimension(spark, view, "location_dim", current, warehouse)


def _load_property(spark: SparkSession, data_dir: str, view: DataFrame, warehouse: str) -> DataFrame:
    current = read_property_dim(spark, table_path(data_dir, "property_dim_current"))
    return _load_dimension(spark, view, "property_dim", current, warehouse)


def _load_fact(spark: SparkSession, data_dir: str, view: DataFrame, warehouse: str) -> DataFrame:
    location, prop = _load_location(spark, data_dir, view, warehouse), _load_property(spark, data_dir, view, warehouse)
    fact = W.listing_fact(view, prop, location)
    W.append_new(fact, f"{warehouse}/listing_fact", W.STAR_KEYS["listing_fact"])
    return spark.read.schema(fact.schema).parquet(f"{warehouse}/listing_fact")


def _load_attributes(spark: SparkSession, view: DataFrame, warehouse: str) -> DataFrame:
    attributes = W.listing_attributes(view)
    W.append_new(attributes, f"{warehouse}/listing_attributes", W.STAR_KEYS["listing_attributes"])
    return spark.read.schema(attributes.schema).parquet(f"{warehouse}/listing_attributes")


def location_dim_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append new (region, district) pairs to the location dimension under `warehouse` and return the dimension.

    This and the other loads write to the folder `warehouse`, by default a fresh
    run folder, and create their tables there if missing. A second load of the
    same listings appends nothing.
    """
    return _load_location(spark, data_dir, _view(spark, data_dir), warehouse or work_dir(spark, "warehouse"))


def property_dim_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append new attribute combinations to the property dimension and return the dimension."""
    return _load_property(spark, data_dir, _view(spark, data_dir), warehouse or work_dir(spark, "warehouse"))


def listing_fact_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load both dimensions, then append listings not stored yet to the fact table and return it."""
    return _load_fact(spark, data_dir, _view(spark, data_dir), warehouse or work_dir(spark, "warehouse"))


def listing_attributes_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the fact table, then append the flags of listings not stored yet and return the attribute table."""
    view, target = _view(spark, data_dir), warehouse or work_dir(spark, "warehouse")
    _load_fact(spark, data_dir, view, target)
    return _load_attributes(spark, view, target)


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole star schema into a fresh folder and count what breaks its constraints."""
    view, target = _view(spark, data_dir), work_dir(spark, "warehouse")
    fact = _load_fact(spark, data_dir, view, target)
    location = read_location_dim(spark, f"{target}/location_dim")
    prop = read_property_dim(spark, f"{target}/property_dim")
    return W.constraint_violations(location, prop, fact, _load_attributes(spark, view, target), view)


# ---- value maps and log jobs ---------------------------------------------------


def district_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.district_name_map(log_from_dir(spark, data_dir))


def category_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.category_value_map(log_from_dir(spark, data_dir))


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.tag_vocabulary(log_from_dir(spark, data_dir))


def scrape_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.scrape_volume_by_day(log_from_dir(spark, data_dir))


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.id_conflicts(log_from_dir(spark, data_dir))


def published_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.published_date_repair(log_from_dir(spark, data_dir))


def known_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_ids(log_from_dir(spark, data_dir))


# ---- market analytics ------------------------------------------------------------


def region_volume_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.region_volume_price(_sales(spark, data_dir, "region", "price_usd"))


def district_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.district_extremes(_sales(spark, data_dir, "district", "price_per_sqr"))


def region_price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.region_price_per_sqm(_sales(spark, data_dir, "region", "price_per_sqr"))


def sale_rent_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sale_rent_mix(_clean(spark, data_dir, "region", "listing_type"))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_distribution(_sales(spark, data_dir, "price_usd"))


def price_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_by_rooms(_sales(spark, data_dir, "rooms", "price_usd"))


def negotiable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.negotiable_prices(_sales(spark, data_dir, "negotiable", "price_usd"))


def metro_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metro_premium(_clean(spark, data_dir, "listing_type", "rooms", "near_metro_mentioned", "price_usd"))


def price_by_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_by_floor(_sales(spark, data_dir, "floor", "total_floors", "price_per_sqr"))


def price_by_floor_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_by_floor_position(_sales(spark, data_dir, "floor", "total_floors", "price_per_sqr"))


def popular_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.popular_sizes(_sales(spark, data_dir, "rooms", "total_area_m2"))


def price_by_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_by_building_type(_sales(spark, data_dir, "building_type", "price_usd"))


def price_per_sqm_by_renovation(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_per_sqm_by_renovation(_sales(spark, data_dir, "renovation", "price_per_sqr"))


def age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.age_mix(_clean(spark, data_dir, "age"))


def ceiling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ceiling_price_trend(_sales(spark, data_dir, "ceiling_height", "price_usd"))


def amenity_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.amenity_prevalence(_sales(spark, data_dir, "region", *S.AMENITY_FLAGS))


def price_by_furnished(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_by_furnished(_sales(spark, data_dir, "furnished", "price_usd"))


def price_by_amenity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_by_amenity_count(_sales(spark, data_dir, "price_usd", *S.AMENITY_FLAGS))


def seller_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.seller_mix(_sales(spark, data_dir, "seller_type", "price_usd"))


def commission_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.commission_by_district(_sales(spark, data_dir, "region", "district", "commission"))


def district_price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.district_price_per_sqm(_sales(spark, data_dir, "region", "district", "price_per_sqr", "price_usd"))


def rent_price_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rent_price_by_region(PL.rents(_clean(spark, data_dir, "listing_type", "region", "price_usd")))


def amenity_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.amenity_price_effect(_sales(spark, data_dir, "price_usd", *S.AMENITY_FLAGS))


def region_price_per_sqm_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.region_price_per_sqm_approx(_sales(spark, data_dir, "region", "price_per_sqr"))


def district_price_per_sqm_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.district_price_per_sqm_approx(_sales(spark, data_dir, "region", "district", "price_per_sqr"))


# ---- profiling -----------------------------------------------------------------


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_profile(log_from_dir(spark, data_dir))


def missing_profile_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_from_dir(spark, data_dir)
    return P.missing_profile_by_group(log, "region").unionByName(P.missing_profile_by_group(log, "housing_type"))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_profile(log_from_dir(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_rows(log_from_dir(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(log_from_dir(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(log_from_dir(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.iqr_fences(PL.pre_area_rows(log_from_dir(spark, data_dir), columns=["total_area_m2"]))


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_from_dir(spark, data_dir)
    priced = PL.priced_rows(log)
    clean = PL.clean_listings(log, columns=["total_area_m2", "floor"])
    return (
        P.log_histogram(priced, "price_usd", 100)
        .unionByName(P.log_histogram(clean, "total_area_m2", 100))
        .unionByName(P.log_histogram(clean, "floor", 17))
    )


def suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_from_dir(spark, data_dir)
    priced = C.price_in_usd(C.drop_exact_duplicates(log))
    return P.suspect_rows(priced, PL.clean_listings(log, columns=[*P.SUSPECT_COLUMNS, "listing_type"]))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    log = log_from_dir(spark, data_dir)
    return P.sample_rows(log, n, "head").unionByName(P.sample_rows(log, n, "random", seed))


def classification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.classification_audit(PL.priced_rows(log_from_dir(spark, data_dir)))




# ---- files ------------------------------------------------------------------------


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as headed CSV under a fresh run folder and read it back typed."""
    from kvartal.sources.csv import export_csv, read_listings

    path = export_csv(log_from_dir(spark, data_dir), f"{work_dir(spark, 'csv_round_trip')}/listing_log")
    return read_listings(spark, path)


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last scrape day, rows and scrape days of every stored listing."""
    return L.listing_lifetime(log_from_dir(spark, data_dir))


def price_by_region_and_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median sale price per m2 per region and room count."""
    return M.price_by_region_and_rooms(_sales(spark, data_dir, "region", "rooms", "price_per_sqr"))


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.price_change_log(log_from_dir(spark, data_dir))


def value_for_money(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.value_for_money(_sales(spark, data_dir, "listing_id", "region", "district", "price_per_sqr"))


def seller_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.seller_activity(_clean(spark, data_dir, "seller_type", "region", "negotiable", "commission"))


# ---- listings over time, identity and models ---------------------------------------


def resolve_listing_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.resolve_listing_identity(log_from_dir(spark, data_dir))


def active_listings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir, "listing_id", "region", "listing_type")
    return history.active_listings_by_day(log_from_dir(spark, data_dir), clean)


def price_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train a model of sale prices, store it under `path` (by default a fresh run folder) and predict every sale's price."""
    return PM.price_model(_sales(spark, data_dir, *PM.MODEL_COLUMNS), path or work_dir(spark, "price_model"))


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.price_drivers(_sales(spark, data_dir, "price_usd", *features.DRIVER_NUMBERS, *features.DRIVER_CATEGORIES))


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.listing_features(_clean(spark, data_dir, *features.FEATURE_SOURCES))


def listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.listing_clusters(_sales(spark, data_dir, "listing_id", "price_usd", "total_area_m2", *S.AMENITY_FLAGS))


def listing_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.listing_score(_sales(spark, data_dir, "listing_id", "price_per_sqr", "renovation", *S.TAG_FLAGS))


def best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["listing_id", "region", "district", "price_usd", "total_area_m2", "renovation", "url", *S.AMENITY_FLAGS]
    return offers.best_offers(_sales(spark, data_dir, *columns))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["listing_id", "region", "district", "rooms", "price_usd", "price_per_sqr", "total_area_m2"]
    return offers.comparable_sales(_sales(spark, data_dir, *columns))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.market_cube(_sales(spark, data_dir, "price_per_sqr", *offers.CUBE_DIMENSIONS, *S.AMENITY_FLAGS))


def merge_district_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.merge_district_spellings(_clean(spark, data_dir, "region", "district"))


def cross_site_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.cross_site_matches(_clean(spark, data_dir, "listing_id", "url", "total_area_m2", "price_usd", *identity.FLAT))


def description_price_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.description_price_words(_sales(spark, data_dir, "listing_id", "region", "district", "price_per_sqr", "description"))


def listing_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring the history of listings' terms under `path` (by default a fresh run folder) up to date and return it."""
    target = path or work_dir(spark, "listing_history")
    history.load_history(log_from_dir(spark, data_dir), target)
    return history.stored_history(spark, target)


def _load_star(spark: SparkSession, data_dir: str, view: DataFrame, target: str) -> list[tuple[str, int, int, int]]:
    """Load all star tables from a warehouse view; per table its name and the rows before, added and after."""
    current = {name: table_path(data_dir, f"{name}_current") for name in ("location_dim", "property_dim")}
    stored = {name: f"{target}/{name}" for name in W.STAR_TABLES}
    rows = lambda path: spark.read.parquet(path).count() if path and path_exists(spark, path) else 0
    before = {name: rows(path if path_exists(spark, path) else current.get(name)) for name, path in stored.items()}
    _load_fact(spark, data_dir, view, target)
    _load_attributes(spark, view, target)
    after = {name: rows(path) for name, path in stored.items()}
    return [(name, before[name], after[name] - before[name], after[name]) for name in W.STAR_TABLES]


LOAD_REPORT = "table_name string, rows_before long, rows_added long, rows_after long"


def warehouse_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the whole star schema in one run; per table its rows before, added and after.

    Missing tables are created, the dimensions from their current members. Both
    dimensions are written before the facts, and the facts before the
    attributes. A second run over the same log adds nothing.
    """
    return spark.createDataFrame(_load_star(spark, data_dir, _view(spark, data_dir), warehouse or work_dir(spark, "warehouse")), LOAD_REPORT)


def crawl_to_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Take newly crawled ads from page to warehouse: grow the log, clean it whole, load the star schema.

    The folder `target` holds the rows appended to the log and the star tables.
    Every step adds only what is missing there, so a run that failed midway is
    completed by the next one, and a further run adds nothing.
    """
    target = target or work_dir(spark, "crawl_to_warehouse")
    log, appended = log_from_dir(spark, data_dir), f"{target}/listing_log"
    stored = lambda: read_listing_log(spark, appended) if path_exists(spark, appended) else log.limit(0)
    first = log.count()
    before = first + stored().count()
    ingest_crawl_batch(spark, data_dir, appended)
    after = first + stored().count()
    view = PL.clean_listings(log.unionByName(stored()), columns=S.WAREHOUSE_COLUMNS)
    report = _load_star(spark, data_dir, materialize(view, "warehouse_view"), target)
    return spark.createDataFrame([("listing_log", before, after - before, after), *report], LOAD_REPORT)
