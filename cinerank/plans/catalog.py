"""Catalog and listing-feed jobs: feeds, details, admin pages, totals and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import asking
from cinerank.operators import catalog as CT
from cinerank.operators.arrivals import arrivals_by_people
from cinerank.operators.title_match import match_titles
from cinerank.plans.titles import TITLE_LOOKUP_CTE, title_lookup
from cinerank.sources import snapshots
from cinerank.sources.tables import Tables

# The listing feed's clock: the last day of the data's time span.
AS_OF = "2024-06-30"
RECENT_DAYS = 7
FEED_SIZE = 5

RECENT_LISTINGS_SQL = """
SELECT * FROM listing_feed WHERE CAST(created_at AS DATE) > DATE '2024-06-30' - 7
"""


def recent_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings created in the seven calendar days up to the as-of date, or later."""
    return CT.recent_listings(Tables(spark, base).listing_feed, AS_OF, RECENT_DAYS)


PERSONAL_NEW_ARRIVALS_SQL = f"""
WITH r AS (SELECT user_id, item_id, rating FROM user_ratings
           UNION ALL SELECT user_id, item_id, rating FROM personal_ratings),
a AS (SELECT * FROM ({RECENT_LISTINGS_SQL}) WHERE item_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY listing_id DESC) = 1),
ap AS (SELECT listing_id, trim(unnest(string_split(lead_actors, ','))) AS p FROM a
       UNION SELECT listing_id, trim(director) FROM a),
cp AS (SELECT item_id, trim(unnest(string_split(lead_actors, ','))) AS p FROM catalog_entries
       UNION SELECT item_id, trim(director) FROM catalog_entries),
n AS (SELECT r.user_id, ap.listing_id, count(DISTINCT r.item_id) AS n_liked
      FROM r JOIN cp USING (item_id) JOIN ap USING (p)
      WHERE p <> '' AND r.rating >= 4 AND r.rating::VARCHAR <> 'nan' AND r.user_id IS NOT NULL
      GROUP BY ALL)
SELECT n.user_id, CAST(row_number() OVER (PARTITION BY n.user_id
                                          ORDER BY n_liked DESC, listing_id DESC) AS INTEGER) AS pos,
       listing_id, a.item_id, a.title, n_liked
FROM n JOIN a USING (listing_id)
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = n.user_id AND r.item_id = a.item_id)
QUALIFY pos <= 5
"""


def personal_new_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Each user's five new arrivals with most directors and actors in common with liked items."""
    t = Tables(spark, base)
    columns = ["user_id", "item_id", "rating"]
    ratings = t.user_ratings.select(*columns).unionByName(t.personal_ratings.select(*columns))
    return arrivals_by_people(ratings, t.catalog_entries,
                              CT.recent_listings(t.listing_feed, AS_OF, RECENT_DAYS))


NEW_ARRIVALS_FEED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listing_id DESC) AS INTEGER) AS pos, listing_id, item_id,
       title, strftime(release_date, '%Y-%m-%d') AS release_label, director, lead_actors,
       description, picture
FROM listing_feed WHERE CAST(created_at AS DATE) > DATE '2024-06-30' - 7
ORDER BY listing_id DESC LIMIT 5
"""


def new_arrivals_feed(spark: SparkSession, base: str) -> DataFrame:
    """The five newest recent listings, with a formatted release date."""
    return CT.newest_listings(Tables(spark, base).listing_feed, AS_OF, RECENT_DAYS, FEED_SIZE)


ITEM_DETAILS_SQL = """
SELECT item_id, title, strftime(release_date, '%Y-%m-%d') AS release_label, director, lead_actors,
       description, picture, listing_id
FROM listing_feed WHERE item_id IN (SELECT item_id FROM rec_results)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY listing_id) = 1
"""


def item_details(spark: SparkSession, base: str) -> DataFrame:
    """Detail rows of every recommended item, from its first listing."""
    t = Tables(spark, base)
    return CT.item_details(t.listing_feed, t.rec_results)


_PAGE_ORDER = ("item_id NULLS FIRST, title NULLS FIRST, release_date NULLS FIRST, "
               "director NULLS FIRST, lead_actors NULLS FIRST, picture NULLS FIRST")

CATALOG_PAGES_SQL = f"""
WITH p AS (SELECT row_number() OVER (ORDER BY {_PAGE_ORDER}) - 1 AS k, * FROM catalog_entries)
SELECT CAST(k // 25 + 1 AS INTEGER) AS page, CAST(k % 25 + 1 AS INTEGER) AS pos,
       item_id, title, release_date, director, lead_actors, picture
FROM p
"""


def catalog_pages(spark: SparkSession, base: str) -> DataFrame:
    """The whole catalog paged 25 to a page, without descriptions."""
    return CT.page_items(Tables(spark, base).catalog_entries)


CATALOG_PAGE_JSON_SQL = f"""
WITH p AS (SELECT row_number() OVER (ORDER BY {_PAGE_ORDER}) - 1 AS k, * FROM catalog_entries),
r AS (
  SELECT CAST(k // 25 + 1 AS INTEGER) AS page, k % 25 AS pos,
         '{{' || concat_ws(',', '"item_id":' || item_id, '"title":' || to_json(title),
                          '"release_date":"' || strftime(release_date, '%Y-%m-%d') || '"',
                          '"director":' || to_json(director),
                          '"lead_actors":' || to_json(lead_actors),
                          '"picture":' || to_json(picture)) || '}}' AS j
  FROM p)
SELECT page, '{{"code":0,"msg":"","count":' || (SELECT count(*) FROM catalog_entries)
             || ',"data":[' || string_agg(j, ',' ORDER BY pos) || ']}}' AS body
FROM r GROUP BY page
"""


def catalog_page_json(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog page as the admin grid's JSON envelope."""
    return CT.catalog_page_json(Tables(spark, base).catalog_entries)


RATING_POOL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY item_id NULLS FIRST, title NULLS FIRST,
                                        picture NULLS FIRST) - 1 AS INTEGER) AS pool_no,
       item_id, title, picture
FROM catalog_entries
ORDER BY item_id NULLS FIRST, title NULLS FIRST, picture NULLS FIRST LIMIT 1000
"""


def rating_pool(spark: SparkSession, base: str) -> DataFrame:
    """The first 1,000 catalog rows offered for rating, numbered for drawing."""
    return CT.rating_pool(Tables(spark, base).catalog_entries)


CATALOG_LISTING_MISMATCH_SQL = """
WITH c AS (SELECT DISTINCT item_id FROM catalog_entries),
     l AS (SELECT DISTINCT item_id FROM listing_feed)
SELECT coalesce(c.item_id, l.item_id) AS item_id,
       CASE WHEN l.item_id IS NULL THEN 'catalog_only' ELSE 'listing_only' END AS side
FROM c FULL JOIN l ON c.item_id = l.item_id
WHERE c.item_id IS NULL OR l.item_id IS NULL
"""


def catalog_listing_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Items present in only one of the catalog and the listing feed."""
    t = Tables(spark, base)
    return CT.catalog_listing_mismatch(t.catalog_entries, t.listing_feed)


TABLE_TOTALS_SQL = """
SELECT 'catalog_entries' AS table_name, CAST(count(*) AS BIGINT) AS total FROM catalog_entries
UNION ALL SELECT 'listing_feed', count(*) FROM listing_feed
UNION ALL SELECT 'accounts', count(*) FROM accounts
"""


def table_totals(spark: SparkSession, base: str) -> DataFrame:
    """Row totals shown with the admin lists."""
    t = Tables(spark, base)
    return CT.table_totals({"catalog_entries": t.catalog_entries, "listing_feed": t.listing_feed,
                            "accounts": t.accounts})


ASSIGN_ITEM_IDS_SQL = """
SELECT edit_id,
       (SELECT coalesce(max(item_id), 0) FROM catalog_entries) + row_number() OVER (ORDER BY edit_id)
         AS item_id
FROM catalog_edits WHERE lower(trim(action)) = 'add'
"""


def assign_item_ids(spark: SparkSession, base: str) -> DataFrame:
    """A new consecutive item id for every catalog addition, in edit order."""
    t = Tables(spark, base)
    return CT.assign_item_ids(t.catalog_entries, t.catalog_edits).select("edit_id", "item_id")


APPLY_CATALOG_EDITS_SQL = """
WITH rem AS (SELECT item_id FROM catalog_edits
             WHERE lower(trim(action)) = 'remove' AND item_id IS NOT NULL),
adds AS (SELECT *, (SELECT coalesce(max(item_id), 0) FROM catalog_entries)
                     + row_number() OVER (ORDER BY edit_id) AS new_id
         FROM catalog_edits WHERE lower(trim(action)) = 'add')
SELECT * FROM catalog_entries WHERE item_id NOT IN (SELECT item_id FROM rem)
UNION ALL
SELECT new_id, title, release_date, director, lead_actors, description, picture FROM adds
"""


def apply_catalog_edits(spark: SparkSession, base: str) -> DataFrame:
    """The next catalog snapshot after admin additions and removals."""
    t = Tables(spark, base)
    return CT.apply_catalog_edits(t.catalog_entries, t.listing_feed, t.catalog_edits).catalog


def apply_catalog_edits_job(spark: SparkSession, base: str, out_root: str) -> int:
    """Publish the next catalog and listing feed together, with the ignored edits."""
    t = Tables(spark, base)
    change = CT.apply_catalog_edits(t.catalog_entries, t.listing_feed, t.catalog_edits)
    return snapshots.publish(spark, out_root, {"catalog_entries": change.catalog,
                                               "listing_feed": change.listings,
                                               "ignored_edits": change.ignored},
                             note="apply_catalog_edits")


ENRICH_RECOMMENDATIONS_SQL = """
SELECT r.user_id, r.item_id, r.score, r.title, c.picture
FROM rec_results r JOIN catalog_entries c ON r.item_id = c.item_id
"""


def enrich_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Results-page rows: stored results with catalog pictures."""
    t = Tables(spark, base)
    return CT.enrich_recommendations(t.rec_results, t.catalog_entries)


SHOWN_RESULT_COUNTS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_stored,
       CAST(count(*) FILTER (WHERE item_id IN (SELECT item_id FROM catalog_entries)) AS BIGINT)
         AS n_shown
FROM rec_results GROUP BY user_id
"""


def shown_result_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per user, stored results and how many of them can still be shown."""
    t = Tables(spark, base)
    return CT.shown_result_counts(t.rec_results, t.catalog_entries)


RECOMMENDATION_COVERAGE_SQL = """
SELECT item_id, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(*) AS BIGINT) AS n_rows, avg(score) AS mean_score
FROM rec_results GROUP BY item_id
"""


def recommendation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per stored recommended item: how many users got it, rows and mean score."""
    return CT.recommendation_coverage(Tables(spark, base).rec_results)


def items_worth_asking(spark: SparkSession, base: str) -> DataFrame:
    """Twenty items for the rating form, chosen so that most raters know at least four of them."""
    t = Tables(spark, base)
    return asking.items_worth_asking(t.user_ratings, t.catalog_entries)


MATCH_CATALOG_TITLES_SQL = f"""
WITH {TITLE_LOOKUP_CTE},
e AS (SELECT DISTINCT item_id, title,
             list_distinct(list_transform(regexp_extract_all(title, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda w: lower(w))) AS words
      FROM catalog_entries),
t AS (SELECT item_id, title,
             list_distinct(list_transform(regexp_extract_all(title, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda w: lower(w))) AS words
      FROM titles),
p AS (SELECT e.item_id, e.title, t.item_id AS match_id, t.title AS match_title,
             len(list_intersect(e.words, t.words)) AS common, len(e.words) + len(t.words) - common AS total
      FROM e JOIN t ON len(e.words) > 0 AND len(t.words) > 0 AND list_has_any(e.words, t.words)),
m AS (SELECT *, common / total AS similarity FROM p WHERE 5 * common >= 4 * total
      QUALIFY row_number() OVER (PARTITION BY item_id, title
                                 ORDER BY common / total DESC, match_id = item_id DESC, match_id) = 1)
SELECT e.item_id, e.title, t.title AS own_title, CAST(m.match_id AS BIGINT) AS match_id, m.match_title, m.similarity
FROM e LEFT JOIN t ON e.item_id = t.item_id
LEFT JOIN m ON e.item_id = m.item_id AND e.title = m.title
WHERE len(e.words) > 0
"""


def match_catalog_titles(spark: SparkSession, base: str) -> DataFrame:
    """The title file's most similar title for every catalog item, to find ids that name another item."""
    return match_titles(Tables(spark, base).catalog_entries, title_lookup(spark, base))
