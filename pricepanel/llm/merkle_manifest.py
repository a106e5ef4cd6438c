"""A manifest that proves each row of a dataset by one digest of the whole.

Rows are the leaves of a tree for each partition of the dataset, in the order of
their id; the partitions' roots are the leaves of one more tree. Within a tree,
aligned blocks of leaves are hashed where they lie. The blocks then exchange roots
as in a butterfly: in each round, groups of ``fanout`` blocks, whose numbers differ
in one digit, swap the roots of all that they have covered so far, and every one of
them hashes the common ancestor itself. After the last round each block knows the
root and what its rows need besides to reach it, and nothing has to be handed down.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.tables import spread_join, stored
from pricepanel.operators.reshape import bounded_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: One level of a proof: the digests to the left and to the right of the own one, in a row.
_PROOF = "array<struct<before:string,behind:string>>"
#: The most blocks whose proofs, of one or two kilobytes each, are sent to all tasks.
_MOST_SENT = 20_000


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes; NULL is told apart from every text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["behind"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level upwards."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda level: F.concat(level["before"], level["behind"]))), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with each one's ``place`` in its tree and the tree's ``size``. No task gets a whole tree."""
    ordered = leaves.repartitionByRange("tree", "id", "leaf").sortWithinPartitions("tree", "id", "leaf")
    rows = stored(ordered.withColumn("_row", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return rows.join(bounded_broadcast(stored(starts)), ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _butterfly(blocks: DataFrame, fanout: int) -> DataFrame:
    """The ``root`` of each tree and the ``upper`` proof of each block, from ``tree``, ``block``, ``node`` and the tree's number of ``blocks``."""
    rounds, most = 0, blocks.agg(F.max("blocks")).first()[0] or 1
    while fanout**rounds < most:
        rounds += 1
    whole = F.lit(1)  # the power of fanout that holds all blocks of the tree
    for r in range(rounds):
        whole = F.when(F.col("blocks") > fanout**r, F.lit(fanout ** (r + 1))).otherwise(whole)
    # Blocks behind the last one have no rows, but take part, so that each group is complete.
    copies = F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("_copy")
    full = blocks.withColumn("_whole", whole.cast("long")).select("*", copies)
    number = F.col("block") + F.floor(F.col("_copy") * F.col("_whole") / fanout)
    full = full.where((F.col("_copy") == 0) | ((F.col("block") < F.col("_whole") / fanout) & (number >= F.col("blocks")) & (F.col("_whole") > 1)))
    state = full.select("tree", number.cast("long").alias("block"), "blocks", F.when(F.col("_copy") == 0, F.col("node")).alias("node"), F.array().cast(_PROOF).alias("upper"))
    for r in range(rounds):
        digit = F.floor(F.col("block") / fanout**r) % fanout
        group = Window.partitionBy("tree", F.col("block") - digit * fanout**r)
        swapped = F.array_sort(F.collect_list(F.when(F.col("node").isNotNull(), F.struct(digit.alias("digit"), "node"))).over(group))
        state = state.withColumn("_group", swapped).withColumn("_digit", digit)
        side = lambda own: F.concat_ws("", F.transform(F.filter("_group", own), lambda x: x["node"]))
        level = F.struct(side(lambda x: x["digit"] < F.col("_digit")).alias("before"), side(lambda x: x["digit"] > F.col("_digit")).alias("behind"))
        ancestor = F.when(F.size("_group") > 0, F.sha2(F.concat_ws("", F.transform("_group", lambda x: x["node"])), 256))
        more = F.col("blocks") > fanout**r
        state = state.withColumns({"upper": F.when(more, F.concat("upper", F.array(level))).otherwise(F.col("upper")), "node": F.when(more, ancestor).otherwise(F.col("node"))}).drop("_group", "_digit")
    return state.where("block < blocks").select("tree", "block", F.col("node").alias("root"), "upper")


def _levels(digests: list[str], fanout: int, height: int | None) -> Iterator[list[str]]:
    """The levels of a tree over ``digests``, up to one node, or ``height`` levels above the leaves."""
    yield digests
    while len(digests) > 1 if height is None else height:
        digests = [hashlib.sha256("".join(digests[i : i + fanout]).encode()).hexdigest() for i in range(0, len(digests), fanout)]
        height = height and height - 1
        yield digests


def _proved(leaves: DataFrame, fanout: int, height: int, above: bool) -> DataFrame:
    """``leaves`` with the ``root`` of each one's tree and its ``proof``; with ``above``, also of the tree over all trees' roots."""
    size = fanout**height
    placed = stored(_numbered(leaves).withColumns({"block": F.floor(F.col("place") / size), "blocks": F.ceil(F.col("size") / size)}).drop("size"))

    def block_root(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        *_, (node,) = _levels(rows.sort_values("place").leaf.tolist(), fanout, height if key[2] > 1 else None)
        return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "blocks": [key[2]], "node": [node]})

    def lower_proofs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        *levels, _ = _levels(rows.leaf.tolist(), fanout, height if key[2] > 1 else None)
        proofs = []
        for i in range(len(rows)):
            proof = []
            for level in levels:
                first = i - i % fanout
                proof.append({"before": "".join(level[first:i]), "behind": "".join(level[i + 1 : first + fanout])})
                i //= fanout
            proofs.append(proof)
        return rows.drop(columns=["place", "blocks"]).assign(lower=proofs)

    keys = ["tree", "block", "blocks"]
    hashed = placed.select(*keys, "place", "leaf").groupBy(*keys).applyInPandas(block_root, "tree string, block long, blocks long, node string")
    upper = stored(_butterfly(stored(hashed), fanout))
    if above:
        subroots = upper.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf"))
        top = _proved(subroots, fanout, height, False).select(F.col("id").alias("tree"), F.col("root").alias("_top"), F.col("proof").alias("_above"))
        joined = spread_join(upper, stored(top), ["tree"], "block")
        upper = stored(joined.select("tree", "block", F.col("root").alias("subroot"), F.col("_top").alias("root"), F.concat("upper", "_above").alias("upper")))
    below = placed.groupBy(*keys).applyInPandas(lower_proofs, placed.drop("place", "blocks").withColumn("lower", F.lit(None).cast(_PROOF)).schema)
    return below.join(bounded_broadcast(upper, _MOST_SENT), ["tree", "block"]).withColumn("proof", F.concat("lower", "upper")).drop("block", "lower", "upper")


def manifest(rows: DataFrame, leaf: Column, id_col: str = "doc_id", partition_col: str = "lang", received: Column | None = None, fanout: int = 2, height: int = 10) -> DataFrame:
    """The proof of every row of a dataset.

    Columns: ``id``, ``leaf``, the ``subroot`` of the row's partition, the ``root`` of all
    and the ``proof`` that leads from the one to the other. ``received``, if given, is the
    digest of the row as somebody else has it, and is passed on for :func:`verified`.
    Partitions are ordered by their value's bytes, NULL first; rows by id, NULL first, and
    rows with equal ids by their digest. Repeated rows are leaves of their own. An empty
    table gives none; other columns are ignored. Blocks have ``fanout ** height`` rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition_col).cast("string")), F.lit(""))
    more = [] if received is None else [received.alias("received")]
    return _proved(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("leaf"), *more), fanout, height, True).drop("tree")


def verified(proofs: DataFrame) -> DataFrame:
    """The rows of a manifest with ``folded_root``, to which the ``received`` digest leads, and whether that is the dataset's root."""
    return proofs.withColumn("folded_root", folded(F.col("received"), F.col("proof"))).withColumn("verified", F.col("folded_root") == F.col("root"))
