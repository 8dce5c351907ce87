"""Merkle manifests for tables: a single root digest and an inclusion proof for every row.

Each group of rows forms a tree with leaves ordered by key, and a tree over those subroots gives the
root. Digests are lowercase hex SHA-256, and a parent's digest is the hash of its children's
concatenated digests.

The base-``arity`` digits of a leaf's rank give its path in the tree. Each level is built by
aggregating over one digit and nesting the children in their parent. The lowest digits form blocks
of bounded size, which need one shuffle for all their levels and whose roots are the leaves of the
next tier. Proofs are built top-down: each block is unnested level by level, adding sibling digests
to each child's proof. No join is needed, and no task or row has to hold an entire group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.functions import sql
from cellargrade.llm.ranks import with_rank
from cellargrade.llm.rows import Scratch, stored

BLOCK_LEAVES = 1024

# One step per level, from leaf to root, holding the left and right sibling digests.
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_CHILDREN_WITH_PROOFS_SQL = """
inline(transform(node.children, (child, place) -> struct(
    child AS node,
    if(node.alone, proof, array_prepend(proof, struct(
        array_join(slice(node.children.digest, 1, place), '') AS before,
        array_join(slice(node.children.digest, place + 2, size(node.children)), '') AS after
    ))) AS proof
)))"""
# Explodes a proof into the nodes on its leaf's path and their siblings.
_PROOF_STEP_NODES_SQL = """
inline(flatten(transform(steps, (step, depth) -> transform(
    regexp_extract_all(concat(step.before, repeat('-', 64), step.after), '.{64}', 0),
    (digest, place) -> struct(
        array_append(slice(places, 1, depth), place) AS path,
        digest,
        place = places[depth] AS reached
    )
))))"""


def leaf_digest(*fields: Column) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(
        F.concat(*(F.coalesce(text, F.lit("-")) for text in length_prefixed)), 256
    )


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root digest from a leaf and its proof. Returns null if either is null."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    group: str | None = None,
    keep: Sequence[str] = (),
    arity: int = 2,
    block_leaves: int = BLOCK_LEAVES,
) -> DataFrame:
    """Build a Merkle manifest with one entry per input row.

    Returns ``key``, the ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``. Each leaf
    is the ``leaf_digest`` of ``fields``, so nulls differ from empty strings and texts are hashed in
    full. At each level, every ``arity`` consecutive nodes get a parent, as does any remainder. The
    last remaining node is the tree's root and is not rehashed. Groups are sorted as binary strings.

    Every row becomes a leaf, including duplicates. Null keys and the null group sort first, and
    rows with the same key are ordered by digest. Empty input produces no rows and therefore no
    root. Other columns are ignored, and ``block_leaves`` does not affect the result.
    """
    if not 2 <= arity <= block_leaves:
        raise ValueError("arity must be at least 2, and at most block_leaves")
    manifest_cols = ["leaf", "subroot", "root", "proof"]
    passthrough_cols = [
        name for name in dict.fromkeys([key, *keep]) if name not in manifest_cols
    ]
    leaves = df.select(
        (_column(group) if group else F.lit(None)).cast("string").alias("group"),
        _column(key).alias("key"),
        leaf_digest(*map(_column, fields)).alias("digest"),
        F.struct(*map(_column, passthrough_cols)).alias("item"),
    )
    with Scratch(df.sparkSession) as scratch:
        nodes, max_group_size = with_rank(scratch.stored(leaves), "key", "digest")
    builder = _MerkleTreeBuilder(arity, block_leaves)
    proofs = builder.proven(
        nodes, max_group_size, builder.above_subroots
    ).withColumnRenamed("digest", "leaf")
    return proofs.select("item.*", *manifest_cols)


def audit(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str],
    key: str = "doc_id",
) -> DataFrame:
    """Verify a copy of a table against its manifest. Only ``root`` needs to be trusted.

    Returns every ``key`` in either input with a ``status``: ``intact``, ``changed``, ``missing``
    from the copy, or ``unproven`` if the key has no entry with a valid proof. A row whose number of
    occurrences differs counts as changed. Null is treated as a regular key. Rows deleted from both
    inputs have no key to report; use ``find_missing_subtrees`` to detect them.
    """
    leaf = leaf_digest(*map(_column, fields)).alias("leaf")
    key_col = _column(key).alias("key")
    is_valid = root_from_proof("leaf", "proof").eqNullSafe(root).cast("int")
    actual = df.select(key_col, leaf, F.lit(1).alias("found"), F.lit(0).alias("proven"))
    combined = actual.union(manifest.select(key_col, "leaf", F.lit(0), is_valid))
    leaf_counts = combined.groupBy("key", "leaf").agg(
        *(F.sum(n).alias(n) for n in ("found", "proven"))
    )
    status = F.expr(
        "CASE WHEN sum(proven) = 0 THEN 'unproven' WHEN sum(found) = 0 THEN 'missing' "
        "WHEN every(found = proven) THEN 'intact' ELSE 'changed' END"
    )
    return leaf_counts.groupBy("key").agg(status).toDF(key, "status")


def find_missing_subtrees(manifest: DataFrame, root: str) -> DataFrame:
    """Return the maximal subtrees under ``root`` that have no valid entry in the manifest.

    Proofs contain sibling digests, so deleted entries can be detected from the remaining ones. Each
    subtree is returned with its ``digest`` and ``path`` (the child indices from the root). Nodes are
    identified by path, so deleting one of two identical rows is also detected. If the manifest is
    empty or has a different root, the root itself is reported. Duplicate entries and entries with a
    null leaf or proof are ignored.

    A copy is complete if this returns no rows and ``audit`` reports every key as intact.
    """
    steps = F.reverse("proof")
    child_indices = F.transform(
        steps, lambda step: (F.length(step.before) / 64).cast("int")
    )
    valid_entries = manifest.filter(root_from_proof("leaf", "proof") == root)
    proof_nodes = valid_entries.select(
        steps.alias("steps"), child_indices.alias("places")
    ).selectExpr(_PROOF_STEP_NODES_SQL)
    single_row = manifest.sparkSession.range(1, numPartitions=1)
    root_node = single_row.select(
        F.array().cast("array<int>"), F.lit(root), F.lit(False)
    )
    reached_root = valid_entries.select(
        F.array().cast("array<int>"), F.lit(root), F.lit(True)
    ).limit(1)
    nodes = proof_nodes.union(root_node).union(reached_root).groupBy("path")
    nodes = nodes.agg(
        F.max("digest").alias("digest"), F.bool_or("reached").alias("reached")
    )
    return nodes.filter(~F.col("reached")).drop("reached")


def _column(name: str) -> Column:
    return F.col(sql.name(name))


@dataclass(frozen=True)
class _MerkleTreeBuilder:
    """Builds Merkle trees from nodes with ``group``, ``rank``, ``digest`` and ``item`` columns."""

    arity: int
    block_leaves: int

    def proven(
        self,
        nodes: DataFrame,
        max_group_size: int,
        add_root_proofs: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Build an inclusion proof for each node.

        Returns ``group``, ``digest``, ``item``, ``subroot``, ``root`` and ``proof``.
        ``max_group_size`` is the node count of the largest group, and ``add_root_proofs`` adds the
        last three columns to the root of each group's tree.
        """
        height = 1
        while (
            self.arity**height < max_group_size
            and self.arity ** (height + 1) <= self.block_leaves
        ):
            height += 1
        n_blocks = -(-max_group_size // self.arity**height)
        block_roots = self._rolled_up(nodes, height, nested=False).select(
            "group", "block", "node.digest"
        )
        block_roots = stored(block_roots)
        if n_blocks > 1:
            next_tier = block_roots.selectExpr(
                "group", "block AS rank", "digest", "block AS item"
            )
            block_proofs = self.proven(
                next_tier, n_blocks, add_root_proofs
            ).withColumnRenamed("item", "block")
        else:
            block_proofs = add_root_proofs(block_roots)

        combined = self._rolled_up(nodes, height, nested=True).unionByName(
            block_proofs, True
        )
        agg_exprs = [
            F.first(name, True).alias(name)
            for name in ("node", "subroot", "root", "proof")
        ]
        level = combined.groupBy("group", "block").agg(*agg_exprs)
        for _ in range(height):
            level = level.selectExpr(
                "group", "subroot", "root", _CHILDREN_WITH_PROOFS_SQL
            )
        return level.select(
            "group", "node.digest", "node.item", "subroot", "root", "proof"
        )

    def above_subroots(self, subroots: DataFrame) -> DataFrame:
        """Build one tree over all group subroots and return each subroot's proof."""
        nodes = subroots.selectExpr("'' AS group", "digest", "group AS item")
        proofs = self.proven(*with_rank(nodes, "item"), self._above_root)
        columns = "item AS group", "0L AS block", "digest AS subroot", "root", "proof"
        return proofs.selectExpr(*columns)

    @staticmethod
    def _above_root(root_node: DataFrame) -> DataFrame:
        digest = F.col("digest")
        return root_node.withColumns(
            {"subroot": digest, "root": digest, "proof": F.array().cast(_PROOF_TYPE)}
        )

    def _rolled_up(self, nodes: DataFrame, height: int, nested: bool) -> DataFrame:
        """Aggregate ``height`` levels into one root ``node`` per ``block``.

        If ``nested`` is true, each node includes its descendants. A node is marked ``alone`` if its
        child is the only node left in the group, in which case the digest is propagated unchanged.
        """
        digits = [f"digit_{n}" for n in range(height)]
        level = nodes.selectExpr(
            "group",
            f"rank div {self.arity**height} AS block",
            *(
                f"int(rank div {self.arity**n} % {self.arity}) AS {d}"
                for n, d in enumerate(digits)
            ),
            f"struct(digest{', item' if nested else ''}) AS node",
        ).repartition("group", "block")
        while digits:
            lowest_digit, *digits = digits
            siblings = F.collect_list(
                F.struct(F.col(lowest_digit).alias("digit"), "node")
            )
            children = F.array_sort(
                siblings, lambda left, right: left.digit - right.digit
            ).node
            level = level.groupBy("group", "block", *digits).agg(
                children.alias("children")
            )
            is_singleton = F.expr(
                f"{' + '.join(['block', *digits])} = 0 AND size(children) = 1"
            )
            concatenated = F.array_join("children.digest", "")
            digest = (
                F.when(is_singleton, concatenated)
                .otherwise(F.sha2(concatenated, 256))
                .alias("digest")
            )
            nested_fields = [is_singleton.alias("alone"), "children"] if nested else []
            level = level.select(
                "group",
                "block",
                *digits,
                F.struct(digest, *nested_fields).alias("node"),
            )
        return level
