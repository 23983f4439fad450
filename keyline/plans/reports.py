"""Reports on the typed behavior stream: hot items, funnels, recommendations
and returning users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators.ranking import top_n_per_key
from keyline.plans.behavior import BEHAVIOR_ROWS_CTE, behavior_rows

SALTS = 64  # parts that a hot user's pairs of items are dealt into


# Hot items -----------------------------------------------------------------------

def hourly_views(rows: DataFrame) -> DataFrame:
    """Views per clock hour and item; works on batch tables and streams."""
    return (rows.where(F.col("behavior") == "view").groupBy(F.window("ts", "1 hour").alias("hour"), "item_id")
            .agg(F.count(F.lit(1)).alias("views")).select(F.col("hour.start").alias("hour_start"), "item_id", "views"))


def hottest(views: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items of every hour; ties to the smaller item id."""
    return (top_n_per_key(views, ["hour_start"], n, [F.desc("views"), F.asc("item_id")], F.col("item_id"))
            .select("hour_start", "rank", "item_id", "views"))


# Purchase funnel -----------------------------------------------------------------

def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item viewed: distinct users who viewed it, of these who put it in the
    cart later, and of these who bought it later still.

    The earliest view decides which carts count, and the earliest of these which
    buys do. Each step is an aggregate per user and item, joined with the steps'
    rows, so a hot item spreads over its users. A user's rows of one item are
    first reduced to distinct times.
    """
    rows = behavior_rows(spark, data_dir).where(F.col("behavior").isin("view", "cart", "buy"))
    steps = rows.select("item_id", "user_id", "behavior", "ts")
    pair = ["item_id", "user_id"]
    viewed = steps.where("behavior = 'view'").groupBy(*pair).agg(F.min("ts").alias("first_view"))
    carted = (steps.where("behavior = 'cart'").distinct().join(viewed, pair).where("ts > first_view")
              .groupBy(*pair).agg(F.min("ts").alias("first_cart")))
    bought = steps.where("behavior = 'buy'").groupBy(*pair).agg(F.max("ts").alias("last_buy"))
    return (viewed.join(carted, pair, "left").join(bought, pair, "left").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewed"), F.count("first_cart").alias("carted"),
        F.count_if(F.col("last_buy") > F.col("first_cart")).alias("bought")))


# Items bought together -------------------------------------------------------------

def bought_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``user_id``, ``item_id`` of all purchases."""
    return behavior_rows(spark, data_dir).where(F.col("behavior") == "buy").select("user_id", "item_id").distinct()


def bought_together(bought: DataFrame) -> DataFrame:
    """``item_id``, ``other_item_id`` and ``users``, the buyers of both.

    A buyer's items are dealt into parts, and each of them meets every part in a
    group of its own. So the many pairs of one buyer spread over tasks, and are
    added up there before they are shuffled by item.
    """
    part = F.pmod(F.xxhash64("item_id"), F.lit(SALTS)).cast("int").alias("part")
    others = bought.select("user_id", part, F.col("item_id").alias("other_item_id"))
    filled = others.groupBy("user_id", "part").agg(F.count(F.lit(1)).alias("n")).select("user_id", "part")
    mine = bought.join(filled, "user_id")
    return (mine.join(others, ["user_id", "part"]).where("item_id != other_item_id")
            .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("users")))


def also_bought(bought: DataFrame, n: int = 10) -> DataFrame:
    """For each item, the ``n`` others with most common buyers; ties to the smaller id."""
    return (top_n_per_key(bought_together(bought), ["item_id"], n, [F.desc("users"), F.asc("other_item_id")], F.col("other_item_id"))
            .select("item_id", "rank", "other_item_id", "users"))


def also_bought_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item bought, the ten other items that most of its buyers also bought."""
    return also_bought(bought_items(spark, data_dir))


def recommended_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items for every buyer, from what goes with the buyer's own items. An
    item's score adds up the common buyers it has with each of them."""
    bought = bought_items(spark, data_dir)
    offers = (bought.join(also_bought(bought).select("item_id", "other_item_id", "users"), "item_id")
              .groupBy("user_id", F.col("other_item_id").alias("item_id")).agg(F.sum("users").alias("score"))
              .join(bought, ["user_id", "item_id"], "left_anti"))
    return (top_n_per_key(offers, ["user_id"], 10, [F.desc("score"), F.asc("item_id")], F.col("item_id"))
            .select("user_id", "rank", "item_id", "score"))


# Returning users -------------------------------------------------------------------

def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and number of days later: the users first seen on that day, and
    those of them who are active again then."""
    days = behavior_rows(spark, data_dir).select("user_id", F.to_date("ts").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    later = (days.join(first, "user_id").groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
             .agg(F.count(F.lit(1)).alias("users")))
    new = later.where("days_later = 0").select("first_day", F.col("users").alias("new_users"))
    return later.join(new, "first_day").select("first_day", "days_later", "new_users", "users")


# Reference SQL (DuckDB over the stored tables), used by the tests.

HOT_ITEMS_HOURLY_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
views AS (SELECT date_trunc('hour', ts) AS hour_start, item_id, count(*) AS views
          FROM behavior_rows WHERE behavior = 'view' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, item_id) AS rank FROM views)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, item_id, views FROM ranked WHERE rank <= 10"""

PURCHASE_FUNNEL_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
v AS (SELECT DISTINCT item_id, user_id FROM behavior_rows WHERE behavior = 'view'),
c AS (SELECT DISTINCT c.item_id, c.user_id FROM behavior_rows v JOIN behavior_rows c USING (item_id, user_id)
      WHERE v.behavior = 'view' AND c.behavior = 'cart' AND c.ts > v.ts),
b AS (SELECT DISTINCT c.item_id, c.user_id
      FROM behavior_rows v JOIN behavior_rows c USING (item_id, user_id) JOIN behavior_rows b USING (item_id, user_id)
      WHERE v.behavior = 'view' AND c.behavior = 'cart' AND b.behavior = 'buy' AND c.ts > v.ts AND b.ts > c.ts)
SELECT item_id, count(*) AS viewed, count(c.user_id) AS carted, count(b.user_id) AS bought
FROM v LEFT JOIN c USING (item_id, user_id) LEFT JOIN b USING (item_id, user_id) GROUP BY item_id"""

_ALSO_BOUGHT_CTE = f"""{BEHAVIOR_ROWS_CTE},
bought AS (SELECT DISTINCT user_id, item_id FROM behavior_rows WHERE behavior = 'buy'),
together AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS users
             FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
also AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id) AS rank
         FROM together QUALIFY rank <= 10)"""

ALSO_BOUGHT_ITEMS_SQL = f"""WITH {_ALSO_BOUGHT_CTE}
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, users FROM also"""

RECOMMENDED_ITEMS_SQL = f"""WITH {_ALSO_BOUGHT_CTE},
offers AS (SELECT user_id, other_item_id AS item_id, CAST(sum(users) AS BIGINT) AS score
           FROM bought JOIN also USING (item_id) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
           FROM offers ANTI JOIN bought USING (user_id, item_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= 10"""

RETURNING_USERS_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM behavior_rows),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS new_users FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, any_value(new_users) AS new_users, count(*) AS users
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, day"""
