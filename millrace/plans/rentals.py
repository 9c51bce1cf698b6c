"""Rental jobs over ``members``, ``membership``, ``dvd``, ``rental``, ``rental_queue``
and ``rental_actions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import fulfilment as ff
from millrace.operators import rentals as rt
from millrace.operators.suggestions import suggest_titles
from millrace.session import scratch_path
from millrace.sources.sinks import write_tables_version
from millrace.sources.tables import read_table

AS_OF = rt.AS_OF


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def load_state(spark: SparkSession, root: str) -> ff.RentalState:
    return ff.RentalState(dvd=_t(spark, root, "dvd"), rental=_t(spark, root, "rental"),
                          rental_queue=_t(spark, root, "rental_queue"),
                          members=_t(spark, root, "members"), membership=_t(spark, root, "membership"))


def rental_allowance(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Discs each member may still receive under the plan limits."""
    return rt.rental_allowance(_t(spark, root, "members"), _t(spark, root, "membership"),
                               _t(spark, root, "rental"), as_of)


def rental_allowance_compat(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The allowance under the legacy rules, defects included, for comparison."""
    return rt.rental_allowance_compat(_t(spark, root, "members"), _t(spark, root, "membership"),
                                      _t(spark, root, "rental"), as_of)


def next_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Each member's first queued title with a copy on hand."""
    return rt.next_in_stock(_t(spark, root, "members"), _t(spark, root, "rental_queue"), _t(spark, root, "dvd"))


def validate_rental_actions(spark: SparkSession, root: str) -> DataFrame:
    """Each submitted return or loss, accepted or rejected with a reason."""
    return rt.validate_rental_actions(_t(spark, root, "rental_actions"), _t(spark, root, "rental")) \
        .drop("pair_rank")


def rental_closures(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The open rental each accepted action closes."""
    rental = _t(spark, root, "rental")
    # Validated actions are read twice below; checkpointing them keeps one pass
    # over the rentals for validation.
    validated = rt.validate_rental_actions(_t(spark, root, "rental_actions"), rental).checkpoint(eager=True)
    return rt.rental_closures(validated, rental, as_of)


def record_lost_items(spark: SparkSession, root: str, start_id: int = 1) -> DataFrame:
    """One charged history record per accepted loss."""
    validated = rt.validate_rental_actions(_t(spark, root, "rental_actions"), _t(spark, root, "rental"))
    return rt.record_lost_items(validated, _t(spark, root, "members"), _t(spark, root, "membership"),
                                start_id)


def apply_inventory_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Stock counters after the batch's accepted returns and losses."""
    validated = rt.validate_rental_actions(_t(spark, root, "rental_actions"), _t(spark, root, "rental"))
    return rt.apply_inventory_deltas(_t(spark, root, "dvd"), validated)


def _batch(spark: SparkSession, root: str, as_of: str = AS_OF) -> ff.BatchResult:
    return ff.process_batch(load_state(spark, root), _t(spark, root, "rental_actions"), as_of)


def allocate_queue(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Titles shipped to the members who acted, within allowances and stock."""
    return ff.ship_batch(load_state(spark, root), _t(spark, root, "rental_actions"), as_of)[0]


def dequeue_items(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The queue with shipped titles removed."""
    return ff.dequeue_items(_t(spark, root, "rental_queue"), allocate_queue(spark, root, as_of))


def create_rentals(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """New rental rows for the shipped titles."""
    state = load_state(spark, root)
    shipments, served = ff.ship_batch(state, _t(spark, root, "rental_actions"), as_of)
    return ff.create_rentals(shipments, served, state.rental, as_of)


def shipment_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The titles each served member was sent, newest rental first."""
    new = create_rentals(spark, root, as_of)
    titles = _t(spark, root, "dvd").select("dvd_id", "title")
    return (new.join(titles, "dvd_id", "left")
            .select("member_id", "rental_id", "title", "request_date")
            .orderBy("member_id", F.col("rental_id").desc()))


def inventory_conservation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per title, discs before and after the batch add up."""
    batch = _batch(spark, root, as_of)
    before = _t(spark, root, "dvd").select("dvd_id", (F.col("on_hand") + F.col("on_rent") + F.col("lost"))
                                           .alias("before"))
    after = batch.state.dvd.select("dvd_id", (F.col("on_hand") + F.col("on_rent") + F.col("lost")).alias("after"))
    shipped = batch.shipments.groupBy("dvd_id").agg(F.count(F.lit(1)).alias("shipped"))
    return (before.join(after, "dvd_id").join(shipped, "dvd_id", "left")
            .select("dvd_id", F.col("before").cast("int"), F.col("after").cast("int"),
                    F.coalesce(F.col("shipped"), F.lit(0)).alias("shipped"),
                    (F.col("before") == F.col("after")).alias("conserved")))


def rental_fulfilment(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Process the batch and publish every changed table as one new state version.

    Returns the rows of each published table, counted from the new version.
    """
    batch = _batch(spark, root, as_of)
    base = scratch_path(spark, "rental-state")
    tables = {
        "dvd": batch.state.dvd, "rental": batch.state.rental, "rental_queue": batch.state.rental_queue,
        "lost_dvd_history": batch.lost_items, "shipments": batch.shipments,
        "rejected_actions": batch.validated.where(~F.col("valid")).drop("pair_rank"),
    }
    return publish_state(spark, base, tables)


def publish_state(spark: SparkSession, base: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write all tables as one new committed version; return their row counts."""
    path = write_tables_version(tables, base)
    counts = None
    for name in tables:
        c = spark.read.parquet(f"{path}/{name}").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def title_demand(spark: SparkSession, root: str) -> DataFrame:
    """Queued demand against copies on hand, per title."""
    return rt.title_demand(_t(spark, root, "dvd"), _t(spark, root, "rental_queue"), _t(spark, root, "rental"))


def member_rental_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per member: rentals, titles, discs out and days out."""
    return rt.member_rental_stats(_t(spark, root, "rental"))


def popular_titles_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Titles with at least ``share`` of all rentals.

    Counts per title are exact: the aggregate combines map-side, so only one
    row per title and task crosses the shuffle, which is cheaper than any
    sketch at this key count and has no error at all.
    """
    rental = _t(spark, root, "rental")
    per = rental.groupBy("dvd_id").agg(F.count(F.lit(1)).alias("rentals"))
    n = rental.agg(F.count(F.lit(1))).scalar()
    return per.where(F.col("rentals") >= F.lit(share) * n).select("dvd_id", "rentals")


def recent_rentals(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each member's newest rentals with their titles."""
    return rt.recent_rentals(_t(spark, root, "rental"), _t(spark, root, "dvd"), n)


def member_plan_check(spark: SparkSession, root: str) -> DataFrame:
    """Members whose plan is missing or unknown."""
    return rt.member_plan_check(_t(spark, root, "members"), _t(spark, root, "membership"))


def queue_validation(spark: SparkSession, root: str) -> DataFrame:
    """Queue rows that shipping cannot use, with reasons."""
    return rt.queue_validation(_t(spark, root, "rental_queue"), _t(spark, root, "members"), _t(spark, root, "dvd"))


def stock_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose on-rent counter disagrees with the open rentals."""
    return rt.stock_history_audit(_t(spark, root, "dvd"), _t(spark, root, "rental"))


def title_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, returns, days out and losses per title."""
    return rt.title_turnaround(_t(spark, root, "dvd"), _t(spark, root, "rental"))


def members_waiting_for_stock(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Members with an allowance and a queue but nothing in it on hand."""
    return rt.members_waiting_for_stock(rental_allowance(spark, root, as_of), _t(spark, root, "rental_queue"),
                                        _t(spark, root, "dvd"))


def register_rental_functions(spark: SparkSession, root: str, as_of: str = AS_OF) -> None:
    """Make ``allowance_of(member_id)`` and ``next_dvd_of(member_id)`` callable from SQL.

    Both look a member up in per-member results registered as views; an
    unknown member id gives NULL.  Catalyst turns a call over a table into a
    join instead of one lookup per row.
    """
    rental_allowance(spark, root, as_of).createOrReplaceTempView("member_allowance")
    next_in_stock(spark, root).createOrReplaceTempView("member_next_in_stock")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION allowance_of(m BIGINT) RETURNS INT
                 RETURN SELECT max(allowance) FROM member_allowance WHERE member_id = m""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION next_dvd_of(m BIGINT) RETURNS BIGINT
                 RETURN SELECT max(next_dvd_id) FROM member_next_in_stock WHERE member_id = m""")


def member_rental_lookup(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Allowance and next in-stock title per member, through the SQL functions."""
    register_rental_functions(spark, root, as_of)
    _t(spark, root, "members").createOrReplaceTempView("lookup_members")
    return spark.sql("SELECT member_id, allowance_of(member_id) AS allowance, "
                     "next_dvd_of(member_id) AS next_dvd_id FROM lookup_members")


def allowance_disagreements(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Members whose allowance differs between the legacy and the corrected rules."""
    return rt.allowance_disagreements(_t(spark, root, "members"), _t(spark, root, "membership"),
                                      _t(spark, root, "rental"), as_of)


def peak_discs_out(spark: SparkSession, root: str) -> DataFrame:
    """The most discs of each title that were out at once, and how many copies that leaves."""
    return rt.peak_discs_out(_t(spark, root, "dvd"), _t(spark, root, "rental"))


def member_title_suggestions(spark: SparkSession, root: str, as_of: str = "2024-12-01 00:00:00") -> DataFrame:
    """Ten titles for every member, from what members with similar rentals took before ``as_of``."""
    return suggest_titles(_t(spark, root, "rental"), _t(spark, root, "rental_queue"), _t(spark, root, "dvd"), as_of)


def plan_fit(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest plan that covers what each member was sent, and what changing to it saves."""
    return rt.plan_fit(_t(spark, root, "members"), _t(spark, root, "membership"), _t(spark, root, "rental"))


# SQL statements of the same results over the tables as views.

_COUNTS = """
SELECT member_id, COUNT(*) AS rentals,
  COUNT(*) FILTER (WHERE shipped_date >= date_trunc('month', TIMESTAMP '2024-12-31 12:00:00')
                     AND shipped_date < date_trunc('month', TIMESTAMP '2024-12-31 12:00:00') + INTERVAL 1 MONTH)
    AS shipped_this_month,
  COUNT(*) FILTER (WHERE shipped_date > CAST(last_day(TIMESTAMP '2024-12-31 12:00:00' - INTERVAL 1 MONTH) AS TIMESTAMP)
                     AND shipped_date < CAST(last_day(TIMESTAMP '2024-12-31 12:00:00') AS TIMESTAMP))
    AS shipped_in_window,
  COUNT(*) FILTER (WHERE returned_date IS NULL) AS out_now
FROM rental GROUP BY member_id
"""

RENTAL_ALLOWANCE_SQL = f"""
WITH c AS ({_COUNTS})
SELECT m.member_id, c.rentals IS NOT NULL AS has_history,
       COALESCE(c.shipped_this_month, 0) AS shipped_this_month, COALESCE(c.out_now, 0) AS out_now,
       CAST(CASE WHEN c.rentals IS NULL THEN p.dvd_at_time
            WHEN p.limit_per_month IS NULL OR p.dvd_at_time IS NULL THEN NULL
            ELSE GREATEST(0, LEAST(p.limit_per_month - COALESCE(c.shipped_this_month, 0),
                                   p.dvd_at_time - COALESCE(c.out_now, 0))) END AS INTEGER) AS allowance
FROM members m LEFT JOIN membership p USING (membership_id) LEFT JOIN c USING (member_id)
"""

RENTAL_ALLOWANCE_COMPAT_SQL = f"""
WITH c AS ({_COUNTS})
SELECT m.member_id, COALESCE(c.shipped_in_window, 0) AS shipped_in_window,
       CASE WHEN c.out_now > 0 THEN c.out_now END AS out_now,
       CAST(CASE WHEN c.rentals IS NULL THEN p.dvd_at_time
            WHEN p.limit_per_month - COALESCE(c.shipped_in_window, 0)
                 < p.dvd_at_time - CASE WHEN c.out_now > 0 THEN c.out_now END
              THEN p.limit_per_month - COALESCE(c.shipped_in_window, 0)
            WHEN p.dvd_at_time - CASE WHEN c.out_now > 0 THEN c.out_now END
                 < p.limit_per_month - COALESCE(c.shipped_in_window, 0)
              THEN p.dvd_at_time - CASE WHEN c.out_now > 0 THEN c.out_now END
            END AS INTEGER) AS allowance
FROM members m LEFT JOIN membership p USING (membership_id) LEFT JOIN c USING (member_id)
"""

NEXT_IN_STOCK_SQL = """
WITH c AS (
  SELECT q.member_id, q.dvd_id, q.queue_position,
         ROW_NUMBER() OVER (PARTITION BY q.member_id ORDER BY q.queue_position, q.dvd_id) AS rn
  FROM rental_queue q JOIN dvd d ON d.dvd_id = q.dvd_id AND d.on_hand >= 1
)
SELECT m.member_id, c.dvd_id AS next_dvd_id, c.queue_position
FROM members m LEFT JOIN c ON c.member_id = m.member_id AND c.rn = 1
"""

_VALIDATED = """
WITH o AS (SELECT member_id, dvd_id, COUNT(*) AS open FROM rental WHERE returned_date IS NULL
           GROUP BY 1, 2),
e AS (
  SELECT a.action_id, a.member_id, a.dvd_id, a.action, o.open,
    CASE WHEN a.action IS NULL OR a.action NOT IN (0, 1) THEN 'unknown_action'
         WHEN a.dvd_id IS NULL THEN 'null_title'
         WHEN o.open IS NULL THEN 'not_on_rent' END AS early
  FROM rental_actions a LEFT JOIN o ON o.member_id = a.member_id AND o.dvd_id = a.dvd_id
),
v AS (
  SELECT *, CASE WHEN early IS NULL THEN ROW_NUMBER() OVER (PARTITION BY member_id, dvd_id, early IS NULL
                                                           ORDER BY action_id) END AS pair_rank
  FROM e
)
"""

VALIDATE_RENTAL_ACTIONS_SQL = _VALIDATED + """
SELECT action_id, member_id, dvd_id, action,
       COALESCE(early, CASE WHEN pair_rank > open THEN 'repeated' END) IS NULL AS valid,
       COALESCE(early, CASE WHEN pair_rank > open THEN 'repeated' END) AS reason
FROM v
"""

RENTAL_CLOSURES_SQL = _VALIDATED + """,
acc AS (SELECT * FROM v WHERE early IS NULL AND pair_rank <= open),
r AS (SELECT rental_id, member_id, dvd_id,
             ROW_NUMBER() OVER (PARTITION BY member_id, dvd_id ORDER BY rental_id) AS pair_rank
      FROM rental WHERE returned_date IS NULL)
SELECT acc.action_id, r.rental_id, acc.member_id, acc.dvd_id,
       CASE WHEN acc.action = 0 THEN 'return' ELSE 'lost' END AS kind,
       TIMESTAMP '2024-12-31 12:00:00' AS closed_at
FROM acc JOIN r USING (member_id, dvd_id, pair_rank)
"""

RECORD_LOST_ITEMS_SQL = _VALIDATED + """,
acc AS (SELECT * FROM v WHERE early IS NULL AND pair_rank <= open AND action = 1)
SELECT 1 + ROW_NUMBER() OVER (ORDER BY acc.action_id) - 1 AS record_id, acc.action_id, acc.member_id,
       acc.dvd_id, CAST(p.lost_charge AS DECIMAL(18,2)) AS charge
FROM acc LEFT JOIN members m ON m.member_id = acc.member_id
LEFT JOIN membership p ON p.membership_id = m.membership_id
"""

APPLY_INVENTORY_DELTAS_SQL = _VALIDATED + """,
acc AS (SELECT * FROM v WHERE early IS NULL AND pair_rank <= open),
d AS (SELECT dvd_id, COUNT(*) FILTER (WHERE action = 0) AS r, COUNT(*) FILTER (WHERE action = 1) AS l
      FROM acc GROUP BY 1)
SELECT dvd.dvd_id, dvd.title, CAST(dvd.on_hand + COALESCE(r, 0) AS INTEGER) AS on_hand,
       CAST(dvd.on_rent - COALESCE(r, 0) - COALESCE(l, 0) AS INTEGER) AS on_rent,
       CAST(dvd.lost + COALESCE(l, 0) AS INTEGER) AS lost, dvd.release_year
FROM dvd LEFT JOIN d USING (dvd_id)
"""

TITLE_DEMAND_SQL = """
WITH q AS (SELECT * FROM rental_queue WHERE dvd_id IS NOT NULL),
qm AS (SELECT dvd_id, COUNT(DISTINCT member_id) AS queued_members FROM q GROUP BY 1),
f AS (SELECT dvd_id, COUNT(*) AS first_choice FROM (
        SELECT member_id, dvd_id, ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY queue_position, dvd_id) rn
        FROM q) x WHERE rn = 1 GROUP BY 1),
o AS (SELECT dvd_id, COUNT(*) AS open_rentals FROM rental WHERE returned_date IS NULL GROUP BY 1)
SELECT d.dvd_id, d.on_hand, COALESCE(queued_members, 0) AS queued_members,
       COALESCE(first_choice, 0) AS first_choice, COALESCE(open_rentals, 0) AS open_rentals,
       GREATEST(0, COALESCE(queued_members, 0) - d.on_hand) AS shortage
FROM dvd d LEFT JOIN qm USING (dvd_id) LEFT JOIN f USING (dvd_id) LEFT JOIN o USING (dvd_id)
"""

_DAYS = "(epoch_us(returned_date) - epoch_us(shipped_date)) / 86400000000.0"
_VALID_DAYS = "returned_date IS NOT NULL AND shipped_date IS NOT NULL AND returned_date >= shipped_date"

MEMBER_RENTAL_STATS_SQL = f"""
SELECT member_id, COUNT(*) AS rentals, COUNT(DISTINCT dvd_id) AS distinct_titles,
       COUNT(*) FILTER (WHERE returned_date IS NULL) AS open_now,
       COUNT(*) FILTER (WHERE shipped_date IS NULL) AS unshipped,
       AVG(CASE WHEN {_VALID_DAYS} THEN {_DAYS} END) AS avg_days_out
FROM rental GROUP BY member_id
"""

TITLE_TURNAROUND_SQL = f"""
WITH r AS (SELECT dvd_id, COUNT(*) AS rentals, COUNT(returned_date) AS returned,
                  AVG(CASE WHEN {_VALID_DAYS} THEN {_DAYS} END) AS avg_days_out
           FROM rental GROUP BY 1)
SELECT d.dvd_id, COALESCE(rentals, 0) AS rentals, COALESCE(returned, 0) AS returned, avg_days_out,
       d.on_hand, d.lost,
       CASE WHEN d.on_hand + d.on_rent + d.lost <> 0
            THEN d.lost / (d.on_hand + d.on_rent + d.lost) END AS loss_share
FROM dvd d LEFT JOIN r USING (dvd_id)
"""

STOCK_HISTORY_AUDIT_SQL = """
WITH o AS (SELECT dvd_id, COUNT(*) AS n FROM rental
           WHERE shipped_date IS NOT NULL AND returned_date IS NULL GROUP BY 1)
SELECT d.dvd_id, d.on_hand, d.on_rent, d.lost, COALESCE(o.n, 0) AS open_rentals,
       d.on_rent - COALESCE(o.n, 0) AS difference, d.on_rent - COALESCE(o.n, 0) = 0 AS consistent
FROM dvd d LEFT JOIN o USING (dvd_id)
"""

RECENT_RENTALS_SQL = """
SELECT r.member_id, r.rental_id, CAST(r.rn AS INTEGER) AS recency, r.dvd_id, d.title, r.request_date
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY rental_id DESC) AS rn FROM rental) r
LEFT JOIN dvd d USING (dvd_id)
WHERE r.rn <= 5
"""

MEMBER_PLAN_CHECK_SQL = """
SELECT m.member_id, m.membership_id,
       CASE WHEN m.membership_id IS NULL THEN 'no_plan' ELSE 'unknown_plan' END AS reason
FROM members m LEFT JOIN membership p USING (membership_id)
WHERE m.membership_id IS NULL OR p.membership_id IS NULL
"""

QUEUE_VALIDATION_SQL = """
WITH a AS (
  SELECT q.member_id, q.dvd_id, q.queue_position, q.added_at,
    CASE WHEN q.dvd_id IS NULL THEN 'null_title'
         WHEN m.member_id IS NULL THEN 'unknown_member'
         WHEN d.dvd_id IS NULL THEN 'unknown_title' END AS r
  FROM rental_queue q LEFT JOIN members m ON m.member_id = q.member_id
  LEFT JOIN dvd d ON d.dvd_id = q.dvd_id
), b AS (
  SELECT member_id, dvd_id, queue_position, added_at,
    COALESCE(r, CASE WHEN ROW_NUMBER() OVER (PARTITION BY member_id, dvd_id, r IS NULL
                                             ORDER BY queue_position, added_at) > 1
                     THEN 'repeated_title' END) AS r
  FROM a
), c AS (
  SELECT member_id, dvd_id, queue_position, added_at,
    COALESCE(r, CASE WHEN COUNT(*) OVER (PARTITION BY member_id, queue_position, r IS NULL) > 1
                     THEN 'tied_position' END) AS reason
  FROM b
)
SELECT * FROM c WHERE reason IS NOT NULL
"""

MEMBERS_WAITING_FOR_STOCK_SQL = f"""
WITH a AS ({RENTAL_ALLOWANCE_SQL}), n AS ({NEXT_IN_STOCK_SQL}),
q AS (SELECT member_id, COUNT(*) AS queued FROM rental_queue WHERE dvd_id IS NOT NULL GROUP BY 1)
SELECT a.member_id, a.allowance, q.queued
FROM a JOIN q USING (member_id) JOIN n USING (member_id)
WHERE a.allowance >= 1 AND n.next_dvd_id IS NULL
"""

MEMBER_RENTAL_LOOKUP_SQL = f"""
WITH a AS ({RENTAL_ALLOWANCE_SQL}), n AS ({NEXT_IN_STOCK_SQL})
SELECT a.member_id, a.allowance, n.next_dvd_id FROM a JOIN n USING (member_id)
"""

POPULAR_TITLES_APPROX_SQL = """
SELECT dvd_id, COUNT(*) AS rentals FROM rental GROUP BY dvd_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM rental)
"""

ALLOWANCE_DISAGREEMENTS_SQL = f"""
WITH a AS ({RENTAL_ALLOWANCE_SQL}), c AS ({RENTAL_ALLOWANCE_COMPAT_SQL})
SELECT a.member_id, a.allowance, c.allowance AS compat_allowance, a.shipped_this_month,
       c.shipped_in_window, a.out_now
FROM a JOIN c USING (member_id)
WHERE a.allowance IS DISTINCT FROM c.allowance
"""

# Rentals that keep a disc out, and how many of one {key} are out whenever one is shipped.
_OUT_AT_SHIPMENT = """
WITH o AS (
  SELECT * FROM rental WHERE shipped_date IS NOT NULL AND (returned_date IS NULL OR returned_date > shipped_date)
), n AS (
  SELECT a.{key}, a.shipped_date AS moment, COUNT(*) AS out
  FROM (SELECT DISTINCT {key}, shipped_date FROM o) a
  JOIN o b ON a.{key} = b.{key} AND b.shipped_date <= a.shipped_date AND (b.returned_date IS NULL OR b.returned_date > a.shipped_date)
  GROUP BY 1, 2
)
"""

PEAK_DISCS_OUT_SQL = _OUT_AT_SHIPMENT.format(key="dvd_id") + """
, p AS (SELECT dvd_id, MAX(out) AS peak, MIN(moment) FILTER (WHERE out = top) AS peak_at
        FROM (SELECT *, MAX(out) OVER (PARTITION BY dvd_id) AS top FROM n) t GROUP BY 1)
SELECT d.dvd_id, COALESCE(p.peak, 0) AS peak_out, p.peak_at, on_hand + on_rent AS copies,
       on_hand + on_rent - COALESCE(p.peak, 0) AS spare
FROM dvd d LEFT JOIN p USING (dvd_id)
"""

PLAN_FIT_SQL = _OUT_AT_SHIPMENT.format(key="member_id") + """
, p AS (SELECT member_id, MAX(out) AS peak_out FROM n GROUP BY 1)
, b AS (SELECT member_id, MAX(n) AS busiest_month FROM (
          SELECT member_id, date_trunc('month', shipped_date) AS month, COUNT(*) AS n
          FROM rental WHERE shipped_date IS NOT NULL GROUP BY 1, 2) x GROUP BY 1)
, u AS (SELECT member_id, m.membership_id, COALESCE(busiest_month, 0) AS busiest_month, COALESCE(peak_out, 0) AS peak_out
        FROM members m LEFT JOIN b USING (member_id) LEFT JOIN p USING (member_id))
, f AS (SELECT u.*, c.membership_id AS best, c.monthly_fee,
               ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY c.monthly_fee NULLS LAST, c.membership_id) AS nth
        FROM u LEFT JOIN membership c ON c.limit_per_month >= busiest_month AND c.dvd_at_time >= peak_out)
SELECT member_id, f.membership_id, busiest_month, peak_out, best AS best_membership_id,
       CAST(o.monthly_fee - f.monthly_fee AS DECIMAL(19,2)) AS saving
FROM f LEFT JOIN membership o ON o.membership_id = f.membership_id WHERE nth = 1
"""
