"""One batch of rental actions, end to end.

Returns and losses are validated and applied first (closures, stock deltas,
loss charges); then the members who acted are served from their queues in
the order of their first accepted action, within allowances computed on the
updated rentals; shipped titles leave the queues, new rentals are created and
stock moves from on hand to on rent.  Every output is a new table; nothing is
updated in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.timefns import ntz_literal
from millrace.operators import rentals as rt
from millrace.operators.allocation import allocate
from millrace.operators.common import assign_sequence_ids


@dataclass
class RentalState:
    dvd: DataFrame
    rental: DataFrame
    rental_queue: DataFrame
    members: DataFrame
    membership: DataFrame


@dataclass
class BatchResult:
    validated: DataFrame
    closures: DataFrame
    lost_items: DataFrame
    shipments: DataFrame
    new_rentals: DataFrame
    state: RentalState


def served_members(validated: DataFrame) -> DataFrame:
    """Members with an accepted action, by first accepted action_id, ties by member_id."""
    first = (rt.accepted_actions(validated).groupBy("member_id")
             .agg(F.min("action_id").alias("_first")))
    return first.select("member_id", F.struct("_first", "member_id").alias("priority"))


def allocate_after_actions(state: RentalState, validated: DataFrame, closures: DataFrame,
                           as_of: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Shipments after applying the batch; also the updated rentals, stock and served members."""
    rental_after = rt.apply_closures(state.rental, closures)
    dvd_after = rt.apply_inventory_deltas(state.dvd, validated)
    served = served_members(validated).checkpoint(eager=True)
    # Only the members who acted are served, so only their rentals are counted.
    allowance = rt.rental_allowance(state.members.join(served, "member_id", "left_semi"), state.membership,
                                    rental_after.join(served, "member_id", "left_semi"), as_of)
    stock = dvd_after.select("dvd_id", F.col("on_hand").alias("stock"))
    shipments = allocate(served, allowance, state.rental_queue, stock)
    return shipments, rental_after, dvd_after, served


def create_rentals(shipments: DataFrame, served: DataFrame, rental: DataFrame, as_of: str) -> DataFrame:
    """New rental rows with ids above the greatest existing id, in serving order."""
    top = int(rental.agg(F.coalesce(F.max("rental_id"), F.lit(0)).alias("m")).first()["m"])
    ordered = shipments.join(served, "member_id").withColumn("_order", F.struct("priority", "ship_order"))
    numbered = assign_sequence_ids(ordered, ["_order"], top + 1, "rental_id")
    return numbered.select("rental_id", "member_id", "dvd_id",
                           ntz_literal(as_of).alias("request_date"),
                           F.lit(None).cast("timestamp_ntz").alias("shipped_date"),
                           F.lit(None).cast("timestamp_ntz").alias("returned_date"))


def dequeue_items(queue: DataFrame, shipments: DataFrame) -> DataFrame:
    """The queue without every row of a shipped member and title; positions unchanged."""
    return queue.join(shipments.select("member_id", "dvd_id"), ["member_id", "dvd_id"], "left_anti") \
        .select(*queue.columns)


def ship_batch(state: RentalState, actions: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Only the shipments of a batch, and the served members."""
    validated = rt.validate_rental_actions(actions, state.rental).checkpoint(eager=True)
    closures = rt.rental_closures(validated, state.rental, as_of)
    shipments, _, _, served = allocate_after_actions(state, validated, closures, as_of)
    return shipments, served


def process_batch(state: RentalState, actions: DataFrame, as_of: str, lost_start_id: int = 1) -> BatchResult:
    validated = rt.validate_rental_actions(actions, state.rental).checkpoint(eager=True)
    closures = rt.rental_closures(validated, state.rental, as_of).checkpoint(eager=True)
    lost = rt.record_lost_items(validated, state.members, state.membership, lost_start_id)
    shipments, rental_after, dvd_after, served = allocate_after_actions(state, validated, closures, as_of)
    new_rentals = create_rentals(shipments, served, state.rental, as_of)
    new_state = RentalState(
        dvd=rt.apply_shipments(dvd_after, shipments),
        rental=rental_after.unionByName(new_rentals),
        rental_queue=dequeue_items(state.rental_queue, shipments),
        members=state.members, membership=state.membership)
    return BatchResult(validated, closures, lost, shipments, new_rentals, new_state)
