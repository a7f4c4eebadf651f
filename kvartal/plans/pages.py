"""Jobs over fetched pages: parse once, then extract, discover links and ingest.

Pages are deduplicated by page_id (a replay repeats the whole row) before the
parse, so the Python stage runs once per page. Everything after the parse is
native and narrow, except the keep-first steps, which aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.operators import extract as X
from kvartal.operators.html import page_elements
from kvartal.operators.ingest import SITE_A, SITE_B, known_ids, site_a_url_id, site_b_url_id, url_id
from kvartal.operators.numbering import consecutive_ids
from kvartal.plans.storage import materialize, path_exists, work_dir
from kvartal.sources.csv import append_listings
from kvartal.sources.tables import distinct_pages, log_from_dir, pages_from_dir, read_listing_log


# Pages that one task parses.
PAGES_PER_TASK = 5000


def parsed_pages(pages: DataFrame, source: str | None = None, kind: str | None = None) -> DataFrame:
    """Distinct pages of one source and kind with their node arrays.

    Parsing is CPU-bound and pages are small, so a scan of a few files would
    land in few partitions. Pages are therefore spread first, over as many tasks
    as their number asks for and the cluster has cores at least (a fixed count,
    which adaptive execution keeps), and the replay dedup then runs inside that
    partitioning without another shuffle.
    """
    p = pages
    if source is not None:
        p = p.filter(F.col("source") == source)
    if kind is not None:
        p = p.filter(F.col("kind") == kind)
    width = max(pages.sparkSession.sparkContext.defaultParallelism, p.count() // PAGES_PER_TASK)
    return page_elements(distinct_pages(p.repartition(width, "page_id")))


def _detail(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return parsed_pages(pages_from_dir(spark, data_dir), source, "detail")


def embedded_state_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.embedded_state_fields(_detail(spark, data_dir, SITE_A))


def state_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.state_attributes(_detail(spark, data_dir, SITE_A))


def page_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_price(_detail(spark, data_dir, SITE_A))


def page_seller_negotiable(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_seller_negotiable(_detail(spark, data_dir, SITE_A))


def page_tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_tag_lines(_detail(spark, data_dir, SITE_A))


def json_ld_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.json_ld_fields(_detail(spark, data_dir, SITE_B))


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.fact_rows(_detail(spark, data_dir, SITE_B))


def fact_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.fact_attributes(_detail(spark, data_dir, SITE_B))


def page_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_location(_detail(spark, data_dir, SITE_A))


def page_published_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_published_date(parsed_pages(pages_from_dir(spark, data_dir), kind="detail"))


def extract_site_a_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_site_a(_detail(spark, data_dir, SITE_A))


def extract_site_b_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_site_b(_detail(spark, data_dir, SITE_B))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Raw listing records of the detail pages of both sites (site B: apartments only)."""
    a = X.extract_site_a(parsed_pages(pages, SITE_A, "detail"))
    b = X.extract_site_b(parsed_pages(pages, SITE_B, "detail"))
    return a.unionByName(b)


# ---- link discovery -------------------------------------------------------------


def listing_links(pages: DataFrame, max_pages: int = X.MAX_PAGES, max_candidates: int = X.MAX_CANDIDATES) -> DataFrame:
    """Candidate listing URLs per crawl run in discovery order, within the run's limits.

    Site A keeps each page's first occurrence and stops at the first page with
    no listing link; site B keeps the first occurrence over the run, stops at
    the first page adding nothing new and after `max_candidates` links. Windows
    here run over the links of one run, which the crawl bounds. Pages beyond the
    limit are left out before the parse, and the links are written once.
    """
    index = pages.filter(F.col("kind") == "index")
    numbers = index.groupBy("run_id").agg(F.sort_array(F.collect_set("page_no")).alias("_numbers"))
    last = numbers.select("run_id", F.coalesce(F.get("_numbers", F.lit(max_pages - 1)), F.array_max("_numbers")).alias("_last"))
    within = index.join(last, "run_id").filter(F.col("page_no") <= F.col("_last")).select(*index.columns)
    stored = materialize(X.page_links(parsed_pages(within)), "index-links")
    links = stored.select("run_id", "source", "page_no", F.inline("links"))
    page_spine = stored.select("run_id", "source", "page_no")

    # Site A: per-page first occurrences.
    a = links.filter((F.col("source") == SITE_A) & F.col("href").contains(X.SITE_A_MARKER))
    a = a.withColumn(
        "url",
        F.substring_index(
            F.when(F.col("href").startswith("/"), F.concat(F.lit(X.SITE_A_BASE), F.col("href"))).otherwise(F.col("href")),
            "?",
            1,
        ),
    )
    a = a.groupBy("run_id", "source", "page_no", "url").agg(F.min("a_pos").alias("a_pos"))
    a_pages = page_spine.filter(F.col("source") == SITE_A).join(
        a.groupBy("run_id", "page_no").agg(F.count(F.lit(1)).alias("_n")), ["run_id", "page_no"], "left"
    )
    a_stop = a_pages.filter(F.col("_n").isNull()).groupBy("run_id").agg(F.min("page_no").alias("_stop"))
    a = a.join(a_stop, "run_id", "left").filter(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop")))

    # Site B: first occurrence over the run.
    b = links.filter(F.col("source") == SITE_B).withColumn("_cut", F.substring_index("href", "?", 1))
    b = b.filter(F.col("_cut").contains(X.SITE_B_MARKER)).withColumn("url", X.resolve_site_b(F.col("_cut")))
    b = b.groupBy("run_id", "source", "url").agg(F.min(F.struct("page_no", "a_pos")).alias("_at")).select(
        "run_id", "source", "url", F.col("_at.page_no").alias("page_no"), F.col("_at.a_pos").alias("a_pos")
    )
    b_pages = page_spine.filter(F.col("source") == SITE_B).join(
        b.groupBy("run_id", "page_no").agg(F.count(F.lit(1)).alias("_n")), ["run_id", "page_no"], "left"
    )
    b_stop = b_pages.filter(F.col("_n").isNull()).groupBy("run_id").agg(F.min("page_no").alias("_stop"))
    b = b.join(b_stop, "run_id", "left").filter(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop")))
    order_in_run = Window.partitionBy("run_id").orderBy("page_no", "a_pos")
    b = b.withColumn("_n_in_run", F.row_number().over(order_in_run)).filter(F.col("_n_in_run") <= max_candidates)

    both = a.select("run_id", "source", "page_no", "a_pos", "url").unionByName(
        b.select("run_id", "source", "page_no", "a_pos", "url")
    )
    pos = F.row_number().over(Window.partitionBy("run_id", "page_no").orderBy("a_pos")) - 1
    out = both.withColumn("pos", pos.cast("int"))
    lid = F.when(F.col("source") == SITE_B, site_b_url_id(F.col("url"))).otherwise(site_a_url_id(F.col("url")))
    return out.select("run_id", "source", F.col("page_no").cast("int"), "pos", "url", lid.alias("listing_id"))


def discover_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_links(pages_from_dir(spark, data_dir))


def crawl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl run: page counts by kind, candidates, detail pages already known, fetch span."""
    pages = distinct_pages(pages_from_dir(spark, data_dir)).drop("html")
    known = known_ids(log_from_dir(spark, data_dir)).select(
        F.col("source").alias("_ks"), F.col("listing_id").alias("_kid"), F.lit(1).alias("_known")
    )
    det = pages.filter(F.col("kind") == "detail").withColumn("_uid", url_id(F.col("source"), F.col("url")))
    det = det.join(known, (det.source == known._ks) & (det._uid == known._kid), "left")
    known_counts = det.groupBy("run_id").agg(F.count("_known").alias("known_detail_pages"))
    runs = pages.groupBy("run_id").agg(
        F.first("source").alias("source"),
        F.count_if(F.col("kind") == "index").alias("index_pages"),
        F.count_if(F.col("kind") == "detail").alias("detail_pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    cands = listing_links(pages_from_dir(spark, data_dir)).groupBy("run_id").agg(
        F.count_distinct("url").alias("candidates")
    )
    out = runs.join(cands, "run_id", "left").join(known_counts, "run_id", "left")
    return out.select(
        "run_id",
        "source",
        F.col("index_pages").cast("long"),
        F.col("detail_pages").cast("long"),
        F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates"),
        F.coalesce(F.col("known_detail_pages"), F.lit(0)).cast("long").alias("known_detail_pages"),
        "first_fetch",
        "last_fetch",
    )


# ---- batch ingestion ---------------------------------------------------------------


def new_page_records(pages: DataFrame, store: DataFrame) -> DataFrame:
    """Extracted records of detail pages not yet known to the store, first page per id.

    A page is new when its (source, url id) is not among the store's known ids
    and no lower page_id has the same (source, url id). Pages are chosen by id
    and URL alone; their HTML moves once, and known pages are never parsed.
    """
    det = pages.filter(F.col("kind") == "detail").select("page_id", "source", url_id(F.col("source"), F.col("url")).alias("url_id"))
    known = known_ids(store).select(F.col("source").alias("_ks"), F.col("listing_id").alias("_kid"))
    fresh = det.join(known, (det.source == known._ks) & (det.url_id == known._kid), "left_anti")
    first = fresh.groupBy("source", "url_id").agg(F.min("page_id").alias("page_id")).select("page_id")
    # Written once, since extraction reads them for either site.
    return extract_pages(materialize(pages.join(first, "page_id", "left_semi"), "new-pages"))


def ingest_batch(pages: DataFrame, store: DataFrame) -> DataFrame:
    """The rows to append for a batch of pages: new records with ingest_seq above the store's."""
    # The batch is written once under spark.checkpoint.dir so that numbering,
    # which reads it twice, does not parse and extract the pages twice.
    records = materialize(new_page_records(pages, store), "ingest_batch")
    top = store.agg(F.coalesce(F.max("ingest_seq"), F.lit(-1))).scalar()
    return consecutive_ids(records, "page_id", top).select(*S.LOG_COLUMNS)


def ingest_crawl_batch(spark: SparkSession, data_dir: str, appended_path: str | None = None) -> DataFrame:
    """Append the folder's new pages to the listing store and return the rows appended.

    The store is the folder's log plus what stands at `appended_path` (a fresh
    run folder by default), where new rows go. A second run over the same pages
    appends nothing.
    """
    path = appended_path or f"{work_dir(spark, 'ingest_crawl_batch')}/appended"
    store = log_from_dir(spark, data_dir)
    if path_exists(spark, path):
        store = store.unionByName(read_listing_log(spark, path))
    top = store.agg(F.coalesce(F.max("ingest_seq"), F.lit(-1))).first()[0]
    if not append_listings(ingest_batch(pages_from_dir(spark, data_dir), store), path):
        return spark.createDataFrame([], S.LOG_SCHEMA)
    return read_listing_log(spark, path).filter(F.col("ingest_seq") > top)


def append_crawl_batch(spark: SparkSession, pages: DataFrame, store_path: str) -> int:
    """Append a crawl batch's new listings to the Parquet store at `store_path`.

    The store is read first; if it exists but cannot be read the error
    propagates and nothing is written (it is never replaced). An empty batch
    writes nothing, and re-running over the same pages appends nothing.
    Returns the number of rows appended.
    """
    if path_exists(spark, store_path):
        store = read_listing_log(spark, store_path)
        store.limit(1).collect()
    else:
        store = spark.createDataFrame([], S.LOG_SCHEMA)
    return append_listings(ingest_batch(pages, store), store_path)
