"""The item catalog and the public listing feed.

``catalog_entries`` is the admin catalog; the listing feed is a separate table of the same
items with a listing id and creation time, read by the new-arrivals feed and detail pages.
The two are written separately, so they can disagree; edits are applied to both together.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import release_label
from cinerank.operators.paging import assign_ids, one_page, page_envelopes, paged
from cinerank.sources.tables import CATALOG_COLUMNS, LISTING_COLUMNS

PAGE_COLUMNS = ["item_id", "title", "release_date", "director", "lead_actors", "picture"]
POOL_ORDER = ["item_id", "title", "picture"]


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def recent_listings(listings: DataFrame, as_of: date | str, days: int = 7) -> DataFrame:
    """Listings whose UTC creation date is after ``as_of - days``; later dates, even after
    ``as_of`` (clock skew), pass too."""
    first = date.fromisoformat(str(as_of)) - timedelta(days=days - 1)
    return listings.where(F.col("created_at") >= F.lit(datetime(first.year, first.month, first.day, tzinfo=timezone.utc)))


def newest_listings(listings: DataFrame, as_of: date | str, days: int = 7, n: int = 5) -> DataFrame:
    """Home-page feed: the ``n`` recent listings with the highest listing ids, pos 1 first."""
    top = recent_listings(listings, as_of, days).orderBy(F.col("listing_id").desc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col("listing_id").desc())).cast("int")
    return top.select(pos.alias("pos"), "listing_id", "item_id", "title",
                      release_label().alias("release_label"), "director", "lead_actors",
                      "description", "picture")


def item_details(listings: DataFrame, ids: DataFrame) -> DataFrame:
    """Detail rows for the given item ids from each item's first (lowest id) listing."""
    first = F.min_by(F.struct(*LISTING_COLUMNS), "listing_id")
    wanted = listings.join(ids.select("item_id").distinct(), "item_id", "left_semi")
    return (wanted.groupBy("item_id").agg(first.alias("l"))
            .select("item_id", "l.title", release_label("l.release_date").alias("release_label"),
                    "l.director", "l.lead_actors", "l.description", "l.picture", "l.listing_id"))


def page_items(catalog: DataFrame, size: int = 25, page: int | None = None) -> DataFrame:
    """Catalog rows without description, with one-based page and pos (every page, or one).

    Order: item_id, title, release_date, director, lead_actors, picture, nulls first.
    """
    rows = catalog.select(*PAGE_COLUMNS)
    if page is not None:
        return one_page(rows, _asc(PAGE_COLUMNS), page, size)
    return paged(rows, _asc(PAGE_COLUMNS), size).select("page", "pos", *PAGE_COLUMNS)


def catalog_page_json(catalog: DataFrame, size: int = 25) -> DataFrame:
    """One JSON envelope per catalog page, with the table total as ``count``."""
    total = catalog.agg(F.count(F.lit(1))).scalar()
    return page_envelopes(page_items(catalog, size), [F.col(c) for c in PAGE_COLUMNS], total)


def rating_pool(catalog: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` catalog rows by (item_id, title, picture), numbered 0..n-1.

    The limit runs as a distributed top-n; only the ``n`` survivors are numbered.
    """
    top = catalog.select(*POOL_ORDER).orderBy(*_asc(POOL_ORDER)).limit(n)
    number = F.row_number().over(Window.orderBy(*_asc(POOL_ORDER))) - 1
    return top.select(number.cast("int").alias("pool_no"), *POOL_ORDER)


def catalog_listing_mismatch(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Item ids present in exactly one of the catalog and the listing feed."""
    tagged = (catalog.select("item_id", F.lit(1).alias("c"), F.lit(0).alias("l"))
              .unionByName(listings.select("item_id", F.lit(0).alias("c"), F.lit(1).alias("l"))))
    per_item = tagged.groupBy("item_id").agg(F.max("c").alias("c"), F.max("l").alias("l"))
    return (per_item.where(F.col("c") + F.col("l") == 1)
            .select("item_id", F.when(F.col("c") == 1, "catalog_only")
                    .otherwise("listing_only").alias("side")))


def table_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, total) row per named table, every row counted."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("total")).select(
            F.lit(name).alias("table_name"), "total")
        out = one if out is None else out.unionByName(one)
    return out


def normalised_action(col: str = "action") -> Column:
    return F.lower(F.trim(F.col(col)))


class CatalogChange(NamedTuple):
    catalog: DataFrame    # next catalog snapshot
    listings: DataFrame   # next listing feed snapshot
    ignored: DataFrame    # edits whose action is neither add nor remove


def assign_item_ids(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """New ids for additions: max existing id + 1, + 2, ... in edit_id order.

    Ids are consecutive and above every existing id, so they cannot collide.
    """
    adds = edits.where(normalised_action() == "add")
    return assign_ids(catalog, adds, "item_id", [F.col("edit_id").asc()])


def add_items(catalog: DataFrame, listings: DataFrame, new: DataFrame,
              created_at: Column | str = "edited_at",
              listing_ids_above: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Append new items, numbered by ``assign_item_ids``, to the catalog and the listing feed.

    Their item ids are consecutive, so listings take the same order: consecutive ids above the
    maximum of ``listing_ids_above`` (default: ``listings``), without numbering the items again.
    ``created_at`` gives their creation time.
    """
    made = F.col(created_at) if isinstance(created_at, str) else created_at
    above = listings if listing_ids_above is None else listing_ids_above
    last = F.coalesce(above.agg(F.max("listing_id")).scalar(), F.lit(0))
    place = F.col("item_id") - new.agg(F.min("item_id")).scalar() + 1
    listed = (new.withColumn("listing_id", (last + place).cast("bigint"))
              .withColumn("created_at", made).select(*LISTING_COLUMNS))
    return (catalog.select(*CATALOG_COLUMNS).unionByName(new.select(*CATALOG_COLUMNS)),
            listings.select(*LISTING_COLUMNS).unionByName(listed))


def remove_items(catalog: DataFrame, listings: DataFrame,
                 ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete every row of the given item ids from both tables; unknown ids change nothing.

    Ratings and stored results are left alone.
    """
    gone = ids.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return (catalog.join(gone, "item_id", "left_anti").select(*CATALOG_COLUMNS),
            listings.join(gone, "item_id", "left_anti").select(*LISTING_COLUMNS))


def apply_catalog_edits(catalog: DataFrame, listings: DataFrame, edits: DataFrame) -> CatalogChange:
    """Apply additions and removals to the catalog and the listing feed together.

    Removals (action trimmed and lower-cased) delete the named ids from both tables; additions
    get fresh consecutive item ids and are appended to both, listed at their edit time.  Other
    actions are reported as ignored.  The result depends only on the inputs, so re-running the
    same edits on the same tables gives the same snapshots.
    """
    action = normalised_action()
    removed = edits.where(action == "remove").select("item_id")
    kept_catalog, kept_listings = remove_items(catalog, listings, removed)
    added = assign_item_ids(catalog, edits)
    next_catalog, next_listings = add_items(kept_catalog, kept_listings, added,
                                            listing_ids_above=listings)
    ignored = edits.where(~F.coalesce(action.isin("add", "remove"), F.lit(False)))
    return CatalogChange(next_catalog, next_listings, ignored)


def enrich_recommendations(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored results with the catalog picture; items no longer catalogued drop out.

    One row per (stored row, matching catalog row); the title is the stored one.
    """
    pictures = catalog.select("item_id", "picture")
    return recs.join(pictures, "item_id", "inner").select(
        "user_id", "item_id", "score", "title", "picture")


def shown_result_counts(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per user: stored result rows, and how many of them the results page can show."""
    catalogued = catalog.select("item_id").distinct().withColumn("_shown", F.lit(1))
    return (recs.select("user_id", "item_id").join(catalogued, "item_id", "left")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_stored"),
                 F.count("_shown").alias("n_shown")))


def recommendation_coverage(recs: DataFrame) -> DataFrame:
    """Per recommended item: distinct users it is stored for, stored rows and mean score.

    Shows whether a few blockbusters crowd every user's list.  The distinct-user count is
    aggregated on (item, user) first, so a hot item costs one partial row per partition.
    """
    return (recs.groupBy("item_id")
            .agg(F.count_distinct("user_id").alias("n_users"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.avg("score").alias("mean_score")))
