"""Account jobs: registration, status changes, sign-in checks, exports and rating-form draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import accounts as AC
from cinerank.operators import catalog as CT
from cinerank.operators import forms as FM
from cinerank.plans.catalog import RATING_POOL_SQL
from cinerank.sources import snapshots
from cinerank.sources.tables import Tables

REGISTER_ACCOUNTS_SQL = """
SELECT user_id, username, phone, role, status FROM accounts
UNION ALL
SELECT (SELECT coalesce(max(user_id), 0) FROM accounts) + row_number() OVER (ORDER BY signup_id),
       username, phone, 'user', CAST(0 AS INTEGER)
FROM signups WHERE username IS NOT NULL
"""


def register_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts after appending every named sign-up with a fresh consecutive id."""
    t = Tables(spark, base)
    return AC.register_users(t.accounts, t.signups).accounts


def register_accounts_job(spark: SparkSession, base: str, out_root: str) -> tuple[int, int]:
    """Publish the next accounts snapshot with the refused sign-ups; return (version, refused)."""
    t = Tables(spark, base)
    reg = AC.register_users(t.accounts, t.signups)
    version = snapshots.publish(spark, out_root, {"accounts": reg.accounts,
                                                  "refused_signups": reg.refused},
                                note="register_accounts")
    refused = snapshots.read_latest(spark, out_root, "refused_signups").count()
    return version, refused


APPLY_STATUS_CHANGES_SQL = """
WITH l AS (SELECT user_id, arg_max(status, change_id) AS s FROM status_changes GROUP BY user_id)
SELECT a.user_id, a.username, a.phone, a.role, coalesce(l.s, a.status) AS status
FROM accounts a LEFT JOIN l ON a.user_id = l.user_id
"""


def apply_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Accounts after the admin change log; the latest change per user wins."""
    t = Tables(spark, base)
    return AC.set_user_status(t.accounts, t.status_changes)


def apply_status_changes_job(spark: SparkSession, base: str, out_root: str) -> int:
    """Publish the next accounts snapshot after the change log."""
    return snapshots.publish(spark, out_root, {"accounts": apply_status_changes(spark, base)},
                             note="apply_status_changes")


# Sign-in classification shared by two jobs.
_ACCESS_CTE = """
b AS (SELECT username, user_id, role, status FROM accounts
      QUALIFY row_number() OVER (PARTITION BY username ORDER BY user_id) = 1),
acc AS (
  SELECT l.attempt_id, b.user_id,
         CASE WHEN b.user_id IS NULL THEN 'unknown' WHEN b.status = 1 THEN 'disabled'
              WHEN b.status = 0 AND b.role = 'user' THEN 'user' WHEN b.status = 0 THEN 'admin'
              ELSE 'none' END AS access
  FROM login_attempts l LEFT JOIN b ON l.username = b.username)
"""

ACCOUNT_ACCESS_CHECK_SQL = f"WITH {_ACCESS_CTE} SELECT attempt_id, user_id, access FROM acc"


def _access(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return AC.account_access(t.login_attempts, t.accounts)


def account_access_check(spark: SparkSession, base: str) -> DataFrame:
    """Every sign-in request classified by the state of the account its name matches."""
    return _access(spark, base).select("attempt_id", "user_id", "access")


ACCESS_AT_SIGN_IN_SQL = """
WITH b AS (SELECT username, user_id, role, status FROM accounts
           QUALIFY row_number() OVER (PARTITION BY username ORDER BY user_id) = 1),
c AS (SELECT l.attempt_id, max(s.change_id) AS change_id
      FROM login_attempts l JOIN b ON l.username = b.username
      JOIN status_changes s ON s.user_id = b.user_id AND s.changed_at <= l.attempted_at GROUP BY l.attempt_id),
r AS (SELECT l.attempt_id, b.user_id, b.role, c.change_id,
             CASE WHEN c.change_id IS NULL THEN b.status ELSE s.status END AS status
      FROM login_attempts l LEFT JOIN b ON l.username = b.username
      LEFT JOIN c ON l.attempt_id = c.attempt_id LEFT JOIN status_changes s ON s.change_id = c.change_id)
SELECT attempt_id, user_id, change_id, status,
       CASE WHEN user_id IS NULL THEN 'unknown' WHEN status = 1 THEN 'disabled'
            WHEN status = 0 AND role = 'user' THEN 'user' WHEN status = 0 THEN 'admin' ELSE 'none' END AS access
FROM r
"""


def access_at_sign_in(spark: SparkSession, base: str) -> DataFrame:
    """What each sign-in request's account was allowed at that moment, to find sign-ins while disabled."""
    t = Tables(spark, base)
    return (AC.access_at(t.login_attempts, t.accounts, t.status_changes)
            .select("attempt_id", "user_id", "change_id", "status", "access"))


USER_PROFILES_SQL = """
SELECT user_id, username FROM accounts WHERE user_id IN (SELECT user_id FROM rating_forms)
"""


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Names of the users who sent rating forms."""
    t = Tables(spark, base)
    return AC.user_profiles(t.accounts, FM.form_users(t.rating_forms))


MASKED_ACCOUNTS_SQL = """
SELECT user_id, username, '*****' AS password, CASE WHEN phone IS NOT NULL THEN '*****' END AS phone,
       role, CASE WHEN status = 0 THEN 'active' ELSE 'disabled' END AS status_label
FROM accounts
"""


def masked_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with password and phone masked and status as a label."""
    return AC.masked_users(Tables(spark, base).accounts)


ACCOUNT_PAGES_SQL = """
WITH p AS (SELECT row_number() OVER (ORDER BY user_id) - 1 AS k, * FROM accounts)
SELECT CAST(k // 25 + 1 AS INTEGER) AS page, CAST(k % 25 + 1 AS INTEGER) AS pos,
       user_id, username, phone, role, status
FROM p
"""


def account_pages(spark: SparkSession, base: str) -> DataFrame:
    """All accounts paged 25 to a page in id order."""
    return AC.page_users(Tables(spark, base).accounts)


ACCOUNT_PAGE_JSON_SQL = """
WITH p AS (SELECT row_number() OVER (ORDER BY user_id) - 1 AS k, * FROM accounts),
r AS (
  SELECT CAST(k // 25 + 1 AS INTEGER) AS page, k % 25 AS pos,
         '{' || concat_ws(',', '"user_id":' || user_id, '"username":' || to_json(username),
                          '"password":"*****"', '"phone":' || to_json(phone),
                          '"role":' || to_json(role),
                          '"status":' || CASE WHEN status = 0 THEN '"active"' ELSE '"disabled"' END)
         || '}' AS j
  FROM p)
SELECT page, '{"code":0,"msg":"","count":' || (SELECT count(*) FROM accounts) || ',"data":['
             || string_agg(j, ',' ORDER BY pos) || ']}' AS body
FROM r GROUP BY page
"""


def account_page_json(spark: SparkSession, base: str) -> DataFrame:
    """Every account page rendered as the admin grid's JSON envelope."""
    return AC.account_page_json(Tables(spark, base).accounts)


_DRAW_SQL = """
pool AS ({pool}),
d AS (
  SELECT u.user_id, s.slot,
         ('0x' || substr(md5('42:' || u.user_id || ':' || s.slot), 1, 15))::BIGINT
           % (SELECT count(*) FROM pool) AS pool_no
  FROM u, (VALUES (1), (2), (3), (4)) AS s(slot))
SELECT d.user_id, CAST(d.slot AS INTEGER) AS slot, p.item_id, p.title, p.picture
FROM d JOIN pool p ON d.pool_no = p.pool_no
""".format(pool=RATING_POOL_SQL)

SAMPLE_ITEMS_TO_RATE_SQL = ("WITH u AS (SELECT DISTINCT user_id FROM accounts WHERE status = 0),\n"
                            + _DRAW_SQL)

RATING_FORM_PREPARATION_SQL = (f"WITH {_ACCESS_CTE},\n"
                               "u AS (SELECT DISTINCT user_id FROM acc WHERE access = 'user'),\n"
                               + _DRAW_SQL)


def sample_items_to_rate(spark: SparkSession, base: str) -> DataFrame:
    """Four reproducible pool draws per active account."""
    t = Tables(spark, base)
    pool = CT.rating_pool(t.catalog_entries)
    return AC.sample_items_to_rate(AC.active_accounts(t.accounts), pool)


def rating_form_preparation(spark: SparkSession, base: str) -> DataFrame:
    """Four pool draws for every user whose sign-in was classified 'user'."""
    t = Tables(spark, base)
    users = _access(spark, base).where(F.col("access") == "user").select("user_id")
    return AC.sample_items_to_rate(users, CT.rating_pool(t.catalog_entries))
