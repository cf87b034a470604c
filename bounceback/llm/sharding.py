"""Balanced label propagation that co-locates linked documents in shards of equal row counts.

Documents are initially assigned round-robin. In each iteration, every linked document proposes a
move to the shard with most of its neighbours. Quotas per shard pair admit the highest-gain moves
without exceeding shard capacity. Unlinked documents do not affect the edge cut, so they are
assigned to the remaining slots last. Based on Ugander and Backstrom, "Balanced label propagation
for partitioning massive graphs" (2013). Only DataFrame operations are used, and no text is shuffled.
"""

from itertools import accumulate, cycle, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.llm.frames import (
    add_row_numbers,
    salted_join,
    materialize_with_row_keys,
)
from bounceback.workspace import materialize

# Two neighbours moving to each other's shard would oscillate forever. To prevent this, iterations
# alternate between following only lower-numbered and only higher-numbered neighbours.
_LEADER_CONDITIONS = {"lower": "neighbour < node", "higher": "neighbour > node"}


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    max_iterations: int = 6,
) -> DataFrame:
    """Assign each row a ``shard`` in ``[0, n_shards)`` and a contiguous, zero-based ``slot`` in it.

    Edges connect duplicate texts and the document id pairs (``src``, ``dst``) in ``links``.
    Shard row counts differ by at most one, so a group too large for one shard is split.
    The result is independent of input partitioning. It also includes ``doc_id``,
    ``text_bytes`` and ``text_crc32`` for verifying written shards.

    Duplicate rows and rows with a null id get their own slots. Null text is treated as empty.
    A link to a duplicate id applies to one of its rows; links to null or unknown ids are ignored.
    Ties between shards are broken by hash. Other input columns are ignored.
    """
    if min(n_shards, max_iterations) < 1:
        raise ValueError(
            f"need at least one shard and one sweep, not {n_shards} and {max_iterations}"
        )
    nodes = _number_documents(docs)
    edges = _build_duplicate_text_edges(nodes)
    if links is not None:
        edges = edges.unionByName(_links_to_edges(nodes, links))
    assignments = partition_graph(nodes.drop("digest"), edges, n_shards, max_iterations)
    return assignments.select("doc_id", "text_bytes", "text_crc32", "shard", "slot")


def partition_graph(
    nodes: DataFrame, edges: DataFrame, n_shards: int, max_iterations: int
) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``nodes``, aiming for a small edge cut.

    ``edges`` has columns ``node`` and ``neighbour``. The ``node`` column of ``nodes`` must be
    a contiguous, zero-based row number.
    """
    base_size, remainder = divmod(nodes.count(), n_shards)
    capacities = [base_size + (shard < remainder) for shard in range(n_shards)]
    both_directions = F.expr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    edges = materialize(edges.where("node != neighbour").select(both_directions))
    labels = nodes.select("node", (F.col("node") % n_shards).cast("int").alias("shard"))

    directions = cycle(_LEADER_CONDITIONS)
    for iteration in range(max_iterations):
        proposals = materialize(_propose_moves(edges, labels, iteration))
        labels = proposals.select("node", "shard")
        for direction in islice(directions, len(_LEADER_CONDITIONS)):
            requests = proposals.select("node", "shard", f"{direction}.*")
            quotas = materialize(_compute_move_quotas(requests, capacities))
            if not quotas.isEmpty():
                labels = _apply_moves(requests, quotas)
                break
        else:
            break
    return _assign_slots(nodes, labels, capacities)


def _number_documents(docs: DataFrame) -> DataFrame:
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc_metadata = materialize_with_row_keys(
        docs.select(
            "doc_id",
            F.length(content).cast("long").alias("text_bytes"),
            F.crc32(content).alias("text_crc32"),
            F.unhex(F.md5(content)).alias("digest"),
        )
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "digest", "row"]
    return add_row_numbers(doc_metadata, "node", sort_keys).drop("row")


def _build_duplicate_text_edges(nodes: DataFrame) -> DataFrame:
    """Build a star graph per duplicate text, linking every copy to the lowest-numbered one."""
    hubs = nodes.groupBy("digest").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("n")
    )
    duplicates = salted_join(
        nodes.select("digest", "node"), hubs.where("n > 1"), "digest", "node"
    )
    return duplicates.select("node", "neighbour")


def _links_to_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    node_lookup = materialize(nodes.groupBy("doc_id").agg(F.min("node")))
    distinct_links = materialize(links.select("src", "dst").distinct())
    src_resolved = salted_join(
        distinct_links, node_lookup.toDF("src", "node"), "src", "dst"
    )
    edges = salted_join(
        materialize(src_resolved), node_lookup.toDF("dst", "neighbour"), "dst", "node"
    )
    return edges.select("node", "neighbour")


def _propose_moves(edges: DataFrame, labels: DataFrame, iteration: int) -> DataFrame:
    """Return each linked node's ``shard`` and its best ``target`` and ``gain`` per direction.

    The gain is the reduction in cut edges. The proposal is null unless the gain is positive.
    """
    direction_flags = (
        F.bool_or(F.expr(condition)).alias(direction)
        for direction, condition in _LEADER_CONDITIONS.items()
    )
    votes = (
        salted_join(edges, labels.toDF("neighbour", "target"), "neighbour", "node")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), *direction_flags)
        .join(labels, "node")
    )
    candidate = F.struct(
        "votes", F.xxhash64("node", "target", F.lit(iteration)), "target"
    )
    best_targets = votes.groupBy("node", "shard").agg(
        F.max(F.expr("if(target = shard, votes, 0)")).alias("at_home"),
        *(
            F.max(F.when(F.col(direction), candidate)).alias(direction)
            for direction in _LEADER_CONDITIONS
        ),
    )

    def build_proposal(direction: str) -> Column:
        gain = F.col(direction)["votes"] - F.col("at_home")
        return F.when(
            gain > 0, F.struct(f"{direction}.target", gain.alias("gain"))
        ).alias(direction)

    return best_targets.select(
        "node", "shard", *map(build_proposal, _LEADER_CONDITIONS)
    )


def _compute_move_quotas(requests: DataFrame, capacities: list[int]) -> DataFrame:
    """Compute the number of moves allowed per (``shard``, ``target``) pair, omitting zero quotas.

    Requests matched by an opposite request are always granted as swaps. The rest share the target's
    free capacity, prioritizing source shards by mean gain. There is only one row per shard pair,
    so a single partition is enough.
    """
    demand = (
        requests.groupBy("shard", "target")
        .agg(F.count("*").alias("wanted"), F.avg("gain").alias("mean_gain"))
        .coalesce(1)
    )
    reverse_demand = demand.select("target", "shard", "wanted").toDF(
        "shard", "target", "returning"
    )
    loads = demand.groupBy("shard").agg(F.sum("wanted")).toDF("target", "load")

    n_swaps = F.least("wanted", F.coalesce("returning", F.lit(0)))
    n_unmatched = F.col("wanted") - n_swaps
    priority_window = Window.partitionBy("target").orderBy(F.desc("mean_gain"), "shard")
    used_capacity = (
        F.col("load") + F.sum(n_unmatched).over(priority_window) - n_unmatched
    )
    free_capacity = F.greatest(
        _lookup_literal(capacities, F.col("target")) - used_capacity, F.lit(0)
    )
    return (
        demand.join(F.broadcast(reverse_demand), ["shard", "target"], "left")
        .join(F.broadcast(loads), "target")
        .select(
            "shard",
            "target",
            (n_swaps + F.least(n_unmatched, free_capacity)).alias("quota"),
        )
        .where("quota > 0")
    )


def _apply_moves(requests: DataFrame, quotas: DataFrame) -> DataFrame:
    """Apply the highest-gain moves within each quota and return the updated labels."""
    has_target = F.col("target").isNotNull()
    pair_keys = ["shard", "target"]
    updated_labels = (
        add_row_numbers(
            requests.where(has_target),
            "place",
            [F.desc("gain"), "node"],
            within=pair_keys,
        )
        .join(F.broadcast(quotas), pair_keys, "left")
        .selectExpr("node", "if(place < quota, target, shard) AS shard")
    )
    return (
        requests.where(~has_target).select("node", "shard").unionByName(updated_labels)
    )


def _assign_slots(
    nodes: DataFrame, labels: DataFrame, capacities: list[int]
) -> DataFrame:
    """Assign each shard's first slots to its labelled nodes; unlabelled nodes fill the rest."""
    loads = dict(labels.groupBy("shard").count().collect())
    cumulative_free = list(
        accumulate(size - loads.get(shard, 0) for shard, size in enumerate(capacities))
    )
    slot_offsets = [
        size - end for size, end in zip(capacities, cumulative_free, strict=True)
    ]

    position = F.col("place")
    is_linked = F.col("shard").isNotNull()
    fallback_shard = F.size(
        F.filter(F.lit(cumulative_free), lambda end: end <= position)
    )
    ranked_nodes = add_row_numbers(
        nodes.join(labels, "node", "left"), "place", ["node"], within=["shard"]
    )
    return ranked_nodes.select(
        *nodes.columns,
        F.coalesce("shard", fallback_shard).alias("shard"),
        F.when(is_linked, position)
        .otherwise(position + _lookup_literal(slot_offsets, fallback_shard))
        .alias("slot"),
    )


def _lookup_literal(values: list[int], index: Column) -> Column:
    return F.lit(values)[index]
