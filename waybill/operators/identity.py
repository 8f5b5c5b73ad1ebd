"""Customer entity resolution. The name is the only customer key, so spelling variants split a customer's history."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import normalize_name
from waybill.operators.graph import connected_components
from waybill.operators.relational import lookup, union_all
from waybill.session import stage_as_parquet

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 4
BUCKET_SPLIT_THRESHOLD = 128

# Possible length changes from two edits, as (first edit's change, total change). The shorter of
# two strings is treated as the original, so the total is never negative.
_LENGTH_CHANGES = ((0, 0), (-1, 0), (1, 0), (0, 1), (1, 1), (1, 2))


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Split buckets so that any two entries within two edits still share a bucket.

    The shorter ``rest`` is divided into equal segments. Two edits affect at most two segments, so both
    strings match on all the others. Each entry gets one bucket per segment pair, keyed by the text
    outside that pair, and the pair becomes its new ``rest``. An entry is an ``anchor`` where it is
    segmented by its own length; elsewhere it only probes for anchors that it could be an edit of.
    """
    segmentations_sql = ", ".join(
        f"struct({i}, {j}, {first_delta}, {total_delta})"
        for i, j in combinations(range(NUM_SEGMENTS), 2)
        for first_delta, total_delta in _LENGTH_CHANGES
        if j > i + 1 or first_delta == total_delta // 2
    )
    return (
        entries.selectExpr(
            "*", f"inline(array({segmentations_sql})) AS (i, j, shift, growth)"
        )
        .selectExpr("*", "length(rest) - growth AS original")
        .selectExpr(
            "*",
            f"int(original * i div {NUM_SEGMENTS}) AS open_1",
            f"int(original * (i + 1) div {NUM_SEGMENTS}) + shift AS close_1",
            f"int(original * j div {NUM_SEGMENTS}) + shift AS open_2",
            f"int(original * (j + 1) div {NUM_SEGMENTS}) + growth AS close_2",
        )
        .filter("original >= 0 AND open_1 <= close_1 AND open_2 <= close_2")
        .selectExpr(
            "place",
            "text",
            """xxhash64(bucket, original, i, j,
                left(rest, open_1), substr(rest, close_1 + 1, open_2 - close_1), substr(rest, close_2 + 1)
            ) AS bucket""",
            "concat(substr(rest, open_1 + 1, close_1 - open_1), substr(rest, open_2 + 1, close_2 - open_2)) AS rest",
            "anchor AND shift = 0 AND growth = 0 AS anchor",
        )
    )


def _match_by_edit_distance(
    entries: DataFrame, candidates: DataFrame, *extra_join_keys: str
) -> DataFrame:
    # Hint a sort-merge join: Spark's size estimates ignore the bucket splitting, so it might broadcast the entries.
    return (
        lookup(
            entries,
            candidates.hint("merge"),
            ["bucket", "place", *extra_join_keys],
            "inner",
        )
        .filter(f"text != other AND levenshtein(text, other, {MAX_EDIT_DISTANCE}) >= 0")
        .selectExpr("least(text, other) AS a", "greatest(text, other) AS b")
    )


def _link_to_representatives(entries: DataFrame) -> DataFrame:
    """Link each entry to a few representative anchors instead of comparing all pairs.

    Applies to buckets whose anchors have at most two characters in ``rest``, and so all match each other.
    An entry that matches such an anchor shares its ``first`` character, its ``second``, both or
    neither. The minimum text among the anchors sharing those characters is their representative.
    """
    representatives = (
        entries.filter(f"anchor AND length(rest) <= {MAX_EDIT_DISTANCE}")
        .withColumn("first", F.expr("explode(array('', substr(rest, 1, 1)))"))
        .withColumn("second", F.expr("explode(array('', substr(rest, 2, 1)))"))
        .groupBy("bucket", "place", "first", "second", F.length("rest"))
        .agg(F.min("text").alias("other"))
    )
    probe_char = F.expr(
        f"explode(array_union(array(''), split(if(length(rest) > {MAX_EDIT_DISTANCE}, rest, ''), '')))"
    )
    probes = (
        entries.filter(f"length(rest) <= {2 * MAX_EDIT_DISTANCE}")
        .withColumn("first", probe_char)
        .withColumn("second", probe_char)
    )
    return _match_by_edit_distance(probes, representatives, "first", "second")


def find_similar_text_pairs(
    texts: DataFrame, split_threshold: int = BUCKET_SPLIT_THRESHOLD
) -> DataFrame:
    """Return enough pairs (``a``, ``b``) within two edits to connect all such ``text`` values in each ``place``.

    Blocking limits comparisons to small buckets, but the resulting clusters are exact. Each place starts
    as one bucket. A bucket with more than ``split_threshold`` anchors is split repeatedly until it is small
    or its anchors differ in only two positions. Such anchors all match, so a few edges each connect them.
    """
    entries = texts.selectExpr(
        "place", "text", "xxhash64(place) AS bucket", "text AS rest", "true AS anchor"
    )
    pairs = []
    while True:
        anchors = entries.filter("anchor").withColumn(
            "splits", F.length("rest") > MAX_EDIT_DISTANCE
        )
        oversized_buckets = stage_as_parquet(
            anchors.groupBy("bucket", "splits")
            .count()
            .filter(F.col("count") > split_threshold)
        )
        candidates = anchors.join(oversized_buckets, ["bucket", "splits"], "left_anti")
        pairs.append(
            _match_by_edit_distance(
                entries, candidates.selectExpr("bucket", "place", "text AS other")
            )
        )
        entries_by_splittable = {
            splittable: stage_as_parquet(
                lookup(
                    entries,
                    oversized_buckets.filter(F.col("splits") == splittable),
                    "bucket",
                    "left_semi",
                ).distinct()
            )
            for splittable in oversized_buckets.agg(F.collect_set("splits")).first()[0]
        }
        if False in entries_by_splittable:
            pairs.append(_link_to_representatives(entries_by_splittable[False]))
        if True not in entries_by_splittable:
            return union_all(pairs).distinct()
        entries = _split_buckets(entries_by_splittable[True])


def resolve_customer_identities(deliveries: DataFrame) -> DataFrame:
    """Map each customer name to the most frequent name in its cluster, with the cluster's name and delivery counts.

    Names are linked if they differ only in case, whitespace or Unicode form, or if they are at most two
    edits apart and share an address. Each cluster is a connected component of these links.
    """
    names = deliveries.groupBy("customer_name").agg(F.expr("count(*) AS packages"))
    names = stage_as_parquet(names.withColumn("text", normalize_name("customer_name")))
    # Addresses can be thousands of characters long, so hash them to reduce shuffle size.
    hashed_addresses = deliveries.filter("delivery_address != ''").selectExpr(
        "customer_name", "unhex(sha2(delivery_address, 224)) AS place"
    )
    names_by_address = stage_as_parquet(
        hashed_addresses.distinct()
        .join(names, "customer_name")
        .select("place", "text")
        .distinct()
    )
    edges = find_similar_text_pairs(names_by_address)
    members = names.join(
        connected_components(edges).toDF("text", "component"), "text", "left"
    ).selectExpr("customer_name", "packages", "coalesce(component, text) AS family")
    clusters = members.groupBy("family").agg(
        F.expr("min_by(customer_name, struct(-packages, customer_name)) AS main_name"),
        F.expr("count(*) AS group_names"),
        F.expr("sum(packages) AS group_deliveries"),
    )
    return lookup(members, clusters, "family", "inner").drop("family", "packages")
