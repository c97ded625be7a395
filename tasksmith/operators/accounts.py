"""Accounts: credential checks, sign-up validation and registration.

Requests arrive as tables; each is judged against the accounts as stored
before the batch. Competing sign-ups for one new name are settled by the
lowest request id with a grouped minimum (combined map-side), not by a
window over a possibly very popular name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasksmith import schemas
from tasksmith.functions import columns as X


def password_digests(signups: DataFrame) -> DataFrame:
    return signups.select("request_id", X.password_digest("password").alias("digest"))


def verify_logins(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Whether each attempt's name and password digest match a stored account."""
    stored = users.select(F.col("username").alias("_u"), F.col("password").alias("_p"), "role")
    digest = X.password_digest("password")
    judged = attempts.join(stored, (F.col("username") == F.col("_u")) & (digest == F.col("_p")), "left")
    return judged.select("request_id", "username", F.col("_u").isNotNull().alias("authenticated"),
                         F.when(F.col("_u").isNotNull(), F.col("role")).alias("role"))


def failed_login_counts(users: DataFrame, attempts: DataFrame) -> DataFrame:
    judged = verify_logins(users, attempts).join(attempts.select("request_id", "requested_at"), "request_id")
    per_name = (judged.where(F.col("username").isNotNull()).groupBy("username")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.count_if(~F.col("authenticated")).alias("failures"),
                     F.count_if("authenticated").alias("successes"),
                     F.max(F.when(~F.col("authenticated"), F.col("requested_at"))).alias("last_failure_at")))
    names = users.select("username").distinct().withColumn("known", F.lit(True))
    return (per_name.join(names, "username", "left")
            .select("username", "attempts", "failures", "successes", "last_failure_at",
                    F.coalesce("known", F.lit(False)).alias("known")))


def prejudge_signups(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Add ``_early`` (mismatch or empty field, else null) and ``_stored`` (name exists).

    Both depend only on the request and the stored accounts, never on other
    requests, so they can be settled as requests arrive.
    """
    pw = F.coalesce(F.col("password"), F.lit(""))
    confirm = F.coalesce(F.col("confirm_password"), F.lit(""))
    early = (F.when(pw != confirm, F.lit("password_mismatch"))
             .when(X.is_empty("username") | (pw == ""), F.lit("empty_field")))
    stored = users.select("username").distinct().withColumn("_stored", F.lit(True))
    return (signups.withColumn("_early", early).join(stored, "username", "left")
            .fillna(False, subset=["_stored"]))


def validate_signups(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Each sign-up's first refusal reason in form order, or null.

    ``password_mismatch``, then ``empty_field``, then ``name_taken`` (by a
    stored account or by an accepted request with a lower id). Refused
    requests never block later ones, so among requests passing the first two
    checks for a free name, the lowest id wins.
    """
    judged = prejudge_signups(users, signups)
    winners = (judged.where(F.col("_early").isNull() & ~F.col("_stored"))
               .groupBy("username").agg(F.min("request_id").alias("_winner")))
    judged = judged.join(winners, "username", "left")
    taken = F.col("_stored") | (F.col("request_id") != F.col("_winner"))
    reason = F.coalesce(F.col("_early"), F.when(taken, F.lit("name_taken")))
    return judged.select("request_id", "username", reason.alias("reject_reason"), *[
        c for c in ["requested_at", "password", "role"]])


def register_users(users: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted rows, new users table, refused requests with reasons)."""
    judged = validate_signups(users, signups)
    accepted = judged.where(F.col("reject_reason").isNull()).select(
        "request_id", "username", X.password_digest("password").alias("password"),
        F.coalesce(F.col("role"), F.lit("member")).alias("role"))
    new_users = users.unionByName(accepted.drop("request_id"))
    refused = judged.where(F.col("reject_reason").isNotNull()).select("request_id", "username", "reject_reason")
    return accepted, new_users, refused


def seed_users(users: DataFrame, seeds: list[tuple[str, str, str]]) -> DataFrame:
    """Add caller-supplied (username, plain password, role) accounts whose names are missing."""
    spark = users.sparkSession
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["username", "plain", "role"]])
    given = spark.createDataFrame(seeds, schema)
    missing = given.join(users.select("username"), "username", "left_anti")
    added = missing.select("username", X.password_digest("plain").alias("password"), "role")
    return users.unionByName(added.select(*schemas.USERS.fieldNames()))


PASSWORD_DIGESTS_SQL = """
SELECT DISTINCT request_id, sha256(password) AS digest FROM signup_requests
"""

VERIFY_LOGINS_SQL = """
WITH a AS (SELECT DISTINCT request_id, username, password FROM login_attempts)
SELECT a.request_id, a.username, u.username IS NOT NULL AS authenticated, u.role
FROM a LEFT JOIN users u ON u.username = a.username AND u.password = sha256(a.password)
"""

FAILED_LOGIN_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT request_id, requested_at, username, password FROM login_attempts),
j AS (
  SELECT a.username, a.requested_at, u.username IS NOT NULL AS ok
  FROM a LEFT JOIN users u ON u.username = a.username AND u.password = sha256(a.password)
  WHERE a.username IS NOT NULL
)
SELECT username, CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successes,
       max(requested_at) FILTER (WHERE NOT ok) AS last_failure_at,
       username IN (SELECT username FROM users) AS known
FROM j GROUP BY username
"""

VALIDATE_SIGNUPS_SQL = """
WITH r AS (SELECT DISTINCT request_id, username, password, confirm_password, role FROM signup_requests),
e AS (
  SELECT *, CASE WHEN coalesce(password, '') <> coalesce(confirm_password, '') THEN 'password_mismatch'
                 WHEN coalesce(username, '') = '' OR coalesce(password, '') = '' THEN 'empty_field' END AS early,
         username IN (SELECT username FROM users) AS stored
  FROM r
), w AS (
  SELECT username, min(request_id) AS winner FROM e WHERE early IS NULL AND NOT stored GROUP BY username
)
SELECT e.request_id, e.username,
       coalesce(e.early, CASE WHEN e.stored OR e.request_id <> w.winner THEN 'name_taken' END) AS reject_reason
FROM e LEFT JOIN w ON w.username = e.username
"""

REGISTER_USERS_SQL = """
WITH r AS (SELECT DISTINCT request_id, username, password, confirm_password, role FROM signup_requests),
e AS (
  SELECT *, CASE WHEN coalesce(password, '') <> coalesce(confirm_password, '') THEN 'password_mismatch'
                 WHEN coalesce(username, '') = '' OR coalesce(password, '') = '' THEN 'empty_field' END AS early,
         username IN (SELECT username FROM users) AS stored
  FROM r
), w AS (
  SELECT username, min(request_id) AS winner FROM e WHERE early IS NULL AND NOT stored GROUP BY username
)
SELECT e.request_id, e.username, sha256(e.password) AS password, coalesce(e.role, 'member') AS role
FROM e JOIN w ON w.username = e.username AND w.winner = e.request_id
"""
