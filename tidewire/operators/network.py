"""The network of actors: who acts on whom, and who counts for how much in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of an actor's influence that the actors it acts on receive; all actors share the rest equally.
PASSED_ON = 0.85

# Rounds computed between two writes to the shared folder.
ROUNDS_PER_WRITE = 3

# Largest number of actors whose values are sent to every task.
MAX_SENT_ACTORS = 1_000_000


def actor_links(events: DataFrame) -> DataFrame:
    """How many events each actor (``source``) has in which it acts on another (``target``), as ``n``.

    An event counts once for each pair of actors, however often it was loaded.
    Null, ``''`` and ``'null'`` name no actor, and an actor that acts on itself is
    left out.
    """
    pairs = events.select("EventId", F.col("Actor1Code").alias("source"), F.col("Actor2Code").alias("target")).where(
        ~F.col("source").isin("", "null") & ~F.col("target").isin("", "null") & (F.col("source") != F.col("target"))
    )
    return pairs.distinct().groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def _round(shares: DataFrame, worth: DataFrame, send: bool) -> DataFrame:
    """Each actor's worth from that of the actors that act on it, with the ``worth`` it had ``before``."""
    known = worth.select(F.col("actor").alias("source"), "worth")
    received = shares.join(F.broadcast(known) if send else known, "source")
    return received.groupBy(F.col("target").alias("actor")).agg(
        (1 + PASSED_ON * F.sum(F.col("worth") * F.col("share"))).alias("worth"),
        F.max(F.when(F.col("source") == F.col("target"), F.col("worth"))).alias("before"),
    )


def actor_influence(events: DataFrame, accuracy: float = 1e-4) -> DataFrame:
    """Ranks actors: an actor counts for more when actors that matter act on it.

    Returns ``actor``, ``events_from`` and ``events_on`` (its links of
    :func:`actor_links` as source and as target) and ``influence``.  An actor
    passes on 0.85 of its influence, to each target by its share of the links; the
    rest, and what actors without targets would pass on, goes to all actors alike.
    Influences add up to 1, and each is within the relative ``accuracy`` of the
    exact solution.

    The events are read once, to count the links.  From there on the work depends
    on the number of linked pairs: each round sends the actors' values to the links
    and adds up what arrives on the map side first, so that an actor on which
    everybody acts gathers nowhere.  Rounds are computed eagerly and every few of
    them written to the shared checkpoint folder.
    """
    links = actor_links(events).checkpoint()
    ends = links.select(
        F.explode(
            F.array(
                F.struct(F.col("source").alias("actor"), F.col("n").alias("from"), F.lit(0).cast("bigint").alias("on")),
                F.struct(F.col("target").alias("actor"), F.lit(0).cast("bigint").alias("from"), F.col("n").alias("on")),
            )
        ).alias("end")
    ).select("end.*")
    actors = ends.groupBy("actor").agg(F.sum("from").alias("events_from"), F.sum("on").alias("events_on")).checkpoint()
    n_actors = actors.count()
    send = n_actors <= MAX_SENT_ACTORS

    sources = actors.select(F.col("actor").alias("source"), "events_from")
    parts = links.join(F.broadcast(sources) if send else sources, "source")
    # A share of 0 of itself keeps an actor in each round on which nobody acts.
    itself = actors.select(F.col("actor").alias("source"), F.col("actor").alias("target"), F.lit(0.0).alias("share"))
    shares = parts.select("source", "target", (F.col("n") / F.col("events_from")).alias("share")).unionByName(itself).checkpoint()

    # Worth is influence in units of what every actor gets: 1 + 0.85 * what arrives.  It is never below 1, and
    # divided by its sum it is the influence, wherever actors without targets leave theirs.
    worth, total = actors.select("actor", F.lit(1.0).alias("worth")), float(n_actors)
    while n_actors:
        for _ in range(ROUNDS_PER_WRITE):
            worth = _round(shares, worth, send)
        worth = worth.checkpoint()
        # The factor with which the values before the last round add up to what that round makes of them.
        now, before = worth.agg(F.sum("worth"), F.sum("before")).first()
        factor = n_actors / (before - now + n_actors)
        scaled = 1 + factor * (F.col("worth") - 1)
        change, total = worth.agg(F.sum(F.abs(scaled - factor * F.col("before"))), F.sum(scaled)).first()
        worth = worth.select("actor", scaled.alias("worth"))
        # All later rounds together would change no value by more than this.
        if change * PASSED_ON / (1 - PASSED_ON) <= accuracy / 2:
            break
    return actors.join(worth, "actor").select("actor", "events_from", "events_on", (F.col("worth") / (total or 1.0)).alias("influence"))
