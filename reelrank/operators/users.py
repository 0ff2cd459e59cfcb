"""Member operators: profile statistics, genre preferences, sign-ups, preference merges."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import numeric, text
from reelrank.operators.components import connected_components
from reelrank.session import materialize

NO_FAVORITE = "N/A"


def user_rating_stats(members: DataFrame, current: DataFrame) -> DataFrame:
    """Per member: number of current ratings and their mean shown to one decimal.

    The mean is sum/n in double, rounded half up on its exact binary value; a member
    without ratings gets 0 and 0.0.
    """
    per_user = current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    joined = members.select("user_id").join(per_user, "user_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    mean = F.when(n == 0, F.lit(0.0)).otherwise(numeric.round_half_up_exact_1(F.col("_sum") / F.col("_n")))
    return joined.select("user_id", n.alias("n_ratings"), mean.alias("mean_rating"))


def _rated_genres(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """(user, movie, rated_at, genre, genre position) for every genre of every rated movie."""
    cat = catalog.select("movie_id", "genres")
    return (current.select("user_id", "movie_id", "rated_at").join(cat, "movie_id", "inner")
            .select("user_id", "movie_id", "rated_at", F.posexplode("genres").alias("pos", "genre")))


def user_genre_counts(current: DataFrame, catalog: DataFrame) -> DataFrame:
    return _rated_genres(current, catalog).groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n"))


def favorite_genre(members: DataFrame, current: DataFrame, catalog: DataFrame) -> DataFrame:
    """The most frequent genre among rated movies, else `N/A`.

    Ties go to the genre whose first appearance comes last when the ratings are
    walked newest first (by movie id at one instant) and each movie's genres in list
    order, so the rule is two aggregations with no window.
    """
    walk_key = F.struct((-F.unix_micros("rated_at")).alias("t"), "movie_id", "pos")
    counts = _rated_genres(current, catalog).groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n"), F.min(walk_key).alias("first_seen"))
    best = counts.groupBy("user_id").agg(
        F.max(F.struct("n", "first_seen", "genre")).alias("_best")).select(
        "user_id", F.col("_best.genre").alias("favorite_genre"))
    return members.select("user_id").join(best, "user_id", "left").select(
        "user_id", F.coalesce("favorite_genre", F.lit(NO_FAVORITE)).alias("favorite_genre"))


def resolve_genre_filters(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Each request's genre filter: its own comma list when typed (even if it ends up
    empty), else the member's favourites, else stated genres, else none.

    Stored lists are chosen on null, not on empty: an empty favourites list wins.
    """
    prefs = members.select("user_id", F.col("preferences.favorite_genres").alias("_fav"),
                           F.col("preferences.genres").alias("_gen"),
                           F.col("preferences").isNotNull().alias("_has"))
    empty = F.array().cast("array<string>")
    typed = F.col("genres").isNotNull() & (F.col("genres") != "")
    stored = F.when(F.col("_has"), F.coalesce("_fav", "_gen", empty)).otherwise(empty)
    joined = requests.select("request_id", "user_id", "genres").join(prefs, "user_id", "left")
    return joined.select("request_id", F.when(typed, text.comma_list(F.col("genres")))
                         .otherwise(F.coalesce(stored, empty)).alias("wanted_genres"))


def member_genre_filter(members: DataFrame) -> DataFrame:
    """A member's own filter for the recommendation page: favourites if set, else
    stated genres, else empty."""
    empty = F.array().cast("array<string>")
    return members.select("user_id", F.coalesce(F.col("preferences.favorite_genres"),
                                                F.col("preferences.genres"), empty).alias("wanted_genres"))


def merge_preferences(members: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply preference patches; returns (members' lists, rejected patches).

    Per field, the list of the latest patch (patched_at, seq) that supplied it wins,
    else the stored list. Two `max_by` aggregates run per user with partial
    aggregation; patches of unknown users are split off with an anti join.
    """
    known = members.select("user_id")
    valid = patches.join(known, "user_id", "left_semi")
    rejected = patches.join(known, "user_id", "left_anti").withColumn(
        "reject_reason", F.lit("unknown user"))
    order = F.struct("patched_at", "seq")
    latest = valid.groupBy("user_id").agg(
        F.max_by("genres", F.when(F.col("genres").isNotNull(), order)).alias("_g"),
        F.max_by("favorite_genres", F.when(F.col("favorite_genres").isNotNull(), order)).alias("_f"))
    merged = members.select("user_id", "preferences").join(latest, "user_id", "left").select(
        "user_id",
        F.coalesce("_g", F.col("preferences.genres")).alias("genres"),
        F.coalesce("_f", F.col("preferences.favorite_genres")).alias("favorite_genres"))
    return merged, rejected


def normalise_signups(signups: DataFrame) -> DataFrame:
    """Trim usernames (white space) and lower-case emails; nulls stay null."""
    return signups.select("seq", text.strip_space(F.col("username")).alias("username"),
                          F.lower(F.col("email")).alias("email"), "preferences", "requested_at")


def _in_turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accepted attempts of batches (component, seq, username, email) sorted by component and seq."""
    current, names, emails = None, set(), set()
    for batch in batches:
        accepted = []
        for component, seq, name, email in zip(*(batch[c] for c in ("component", "seq", "username", "email"))):
            if component != current:
                current, names, emails = component, set(), set()
            if name not in names and email not in emails:
                names.add(name)
                emails.add(email)
                accepted.append(seq)
        yield pd.DataFrame({"seq": accepted}, dtype="int64")


def _decide_chains(pending: DataFrame) -> DataFrame:
    """(seq) of the accepted among `pending`: attempts that clash, directly or through others, are decided in one task."""
    links = [pending.join(pending.groupBy(key).agg(F.min("seq").alias("b")), key).select(F.col("seq").alias("a"), "b")
             for key in ("username", "email")]
    groups = connected_components(links[0].union(links[1])).withColumnRenamed("node", "seq")
    return (pending.join(groups, "seq", "left")
            .select(F.coalesce("component", "seq").alias("component"), "seq", "username", "email")
            .repartition("component").sortWithinPartitions("component", "seq").mapInPandas(_in_turn, "seq long"))


def register_users(members: DataFrame, signups: DataFrame) -> DataFrame:
    """Decide sign-up attempts as if one at a time in seq order.

    An attempt is accepted when both normalised fields are non-empty and neither is
    held by a member or an earlier accepted attempt; rejected attempts reserve
    nothing. Done in rounds: an undecided attempt that is the earliest on both its
    username and its email must be accepted, and every later attempt sharing either
    field with it must be rejected. Rounds go on while each decides at least half of what
    is left. What then remains are chains, in which every answer hangs on the one before;
    each chain is read in seq order by one task, which holds only the names and emails
    accepted in it. So the number of jobs grows with the logarithm of the attempts at most.
    Results between rounds are tables below the shared checkpoint folder.

    Returns one row per attempt: seq, username, email, preferences, requested_at,
    accepted, reject_reason.
    """
    norm = normalise_signups(signups)
    complete = (F.col("username").isNotNull() & (F.col("username") != "")
                & F.col("email").isNotNull() & (F.col("email") != ""))
    taken_u = members.select("username")
    taken_e = members.select("email")
    pending = (norm.filter(complete).select("seq", "username", "email")
               .join(taken_u, "username", "left_anti").join(taken_e, "email", "left_anti"))
    pending = materialize(pending, "signup_round")
    accepted_parts = []
    left = pending.count()
    while left:
        first_u = pending.groupBy("username").agg(F.min("seq").alias("seq"))
        first_e = pending.groupBy("email").agg(F.min("seq").alias("seq"))
        winners = materialize(pending.join(first_u, ["username", "seq"], "left_semi")
                              .join(first_e, ["email", "seq"], "left_semi"), "signup_round")
        accepted_parts.append(winners.select("seq"))
        pending = materialize(pending.join(winners.select("username"), "username", "left_anti")
                              .join(winners.select("email"), "email", "left_anti"), "signup_round")
        before, left = left, pending.count()
        if left > before / 2:
            accepted_parts.append(materialize(_decide_chains(pending), "signup_chains"))
            break
    if accepted_parts:
        accepted = accepted_parts[0]
        for part in accepted_parts[1:]:
            accepted = accepted.unionByName(part)
        accepted = accepted.withColumn("_acc", F.lit(True))
    else:
        accepted = norm.sparkSession.createDataFrame([], "seq bigint, _acc boolean")
    decided = norm.join(accepted, "seq", "left").withColumn("accepted", F.coalesce("_acc", F.lit(False)))
    reason = (F.when(F.col("accepted"), F.lit(None).cast("string"))
              .when(~complete, F.lit("username and email are required"))
              .otherwise(F.lit("username or email already taken")))
    return decided.select("seq", "username", "email", "preferences", "requested_at", "accepted",
                          reason.alias("reject_reason"))


def accepted_members(members: DataFrame, decisions: DataFrame) -> DataFrame:
    """Members plus accepted sign-ups. New ids are max(existing id) + seq, unique
    because seq is, and computed without a global sort."""
    max_id = members.agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("m")).scalar()
    new = decisions.filter("accepted").select(
        (max_id + F.col("seq")).alias("user_id"), "username", "email", "preferences",
        F.col("requested_at").alias("created_at"))
    return members.select("user_id", "username", "email", "preferences", "created_at").unionByName(new)
