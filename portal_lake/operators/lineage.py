"""Dataset lineage and relationships. A view references the parent dataset it derives from on the same portal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.descriptor import declared_names, descriptor_field
from portal_lake.functions.evaluation import let
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.records import digest
from portal_lake.operators.graph import connected_components, traverse_ancestors
from portal_lake.operators.joins import Lookup, with_group_aggregates
from portal_lake.workspace import materialize


def view_lineage(descriptors: DataFrame) -> DataFrame:
    """Resolve each dataset's root ancestor and its depth below that root.

    ``lineage`` is ``rooted``, ``dangling`` if the last referenced parent has no descriptor, or ``loop``.
    """

    def merge_spans(first: Column, rest: Column) -> Column:
        return rest.withField("parent_id", first["parent_id"]).withField(
            "depth", first["depth"] + 1 + rest["depth"]
        )

    span = F.struct(
        "parent_id",
        F.when(F.col("parent_id").isNull(), "rooted")
        .otherwise("dangling")
        .alias("lineage"),
        F.col("dataset_id").alias("root_id"),
        F.lit(0).alias("depth"),
    )
    is_acyclic = F.col("next").isNull()
    return traverse_ancestors(
        _build_nodes(_with_parent_id(descriptors), span), merge_spans
    ).select(
        "node.*",
        "span.parent_id",
        F.when(is_acyclic, F.col("span.lineage")).otherwise("loop").alias("lineage"),
        F.when(is_acyclic, F.col("span.root_id")).alias("root_id"),
        F.when(is_acyclic, F.col("span.depth")).alias("depth"),
    )


def refresh_impact(descriptors: DataFrame, changes: DataFrame) -> DataFrame:
    """Find datasets that are stale because their own rows, or those of any upstream dataset, changed."""
    change_stats = (
        changes.select(*DATASET_KEY, "change_id", "updated_at")
        .distinct()
        .groupBy(*DATASET_KEY)
        .agg(F.count("*").alias("changes"), F.max("updated_at").alias("latest_change"))
    )
    datasets = _with_parent_id(descriptors).select(
        *DATASET_KEY, "parent_id", F.lit(True).alias("is_described")
    )
    is_changed = F.col("changes").isNotNull()
    span = F.struct(
        "is_described",
        F.lit(1).cast("bigint").alias("length"),
        is_changed.cast("bigint").alias("changed_sources"),
        F.coalesce("changes", F.lit(0)).alias("changes"),
        "latest_change",
        F.when(is_changed, F.lit(0).cast("bigint")).alias("nearest_depth"),
    )
    nodes = materialize(
        _build_nodes(datasets.join(change_stats, list(DATASET_KEY), "full"), span)
    )
    paths = traverse_ancestors(nodes, _add_changes)
    totals = paths.where(F.col("next").isNull()).unionByName(
        traverse_ancestors(_break_cycles(nodes, paths), _add_changes)
    )
    return (
        paths.where(
            F.col("span.is_described") & F.col("span.nearest_depth").isNotNull()
        )
        .join(totals.select("node", "span.changed_sources", "span.changes"), "node")
        .select(
            "node.*",
            "changed_sources",
            "changes",
            "span.latest_change",
            F.col("span.nearest_depth").cast("int").alias("nearest_depth"),
        )
    )


def dataset_families(descriptors: DataFrame, min_fields: int = 3) -> DataFrame:
    """Group datasets connected by view lineage, a shared dataset ID, or an identical set of field names.

    Datasets that share a match key are linked to a single representative rather than pairwise.
    """
    field_names = F.sort_array(
        F.array_distinct(F.array_compact(declared_names(F.col("raw_json"))))
    )
    datasets = materialize(
        _with_parent_id(descriptors).select(
            *DATASET_KEY,
            "parent_id",
            let(
                field_names,
                lambda names: F.when(F.size(names) >= min_fields, digest(names)),
            ).alias("field_set"),
        )
    )
    # Assign node IDs from a materialized table so that a retried task gives its rows the same IDs.
    nodes = materialize(datasets.withColumn("node", F.monotonically_increasing_id()))

    match_keys = F.array_compact(F.array(digest(F.struct("dataset_id")), "field_set"))
    node_keys = nodes.select("node", F.explode(match_keys).alias("trait"))
    match_edges = with_group_aggregates(
        node_keys, ["trait"], F.min("node").alias("other")
    )
    parents = nodes.select(
        "portal", F.col("dataset_id").alias("parent_id"), F.col("node").alias("other")
    )
    view_edges = Lookup.of(parents, ["portal", "parent_id"]).attach(nodes)
    components = connected_components(
        match_edges.select("node", "other").union(view_edges.select("node", "other"))
    )

    members = nodes.join(components, "node", "left").withColumn(
        "family", F.coalesce("component", "node")
    )
    min_key = F.min(
        F.struct(*(F.col(name).alias(f"family_{name}") for name in DATASET_KEY))
    )
    families = with_group_aggregates(
        members,
        ["family"],
        min_key.alias("smallest"),
        F.count("*").alias("family_size"),
    )
    return families.select(*DATASET_KEY, "smallest.*", "family_size")


def _with_parent_id(descriptors: DataFrame) -> DataFrame:
    return descriptors.withColumn(
        "parent_id", descriptor_field(F.col("raw_json"), "modifyingViewUid")
    )


def _build_nodes(datasets: DataFrame, span: Column) -> DataFrame:
    parent = F.when(
        F.col("parent_id").isNotNull(),
        F.struct("portal", F.col("parent_id").alias("dataset_id")),
    )
    return datasets.select(
        F.struct(*DATASET_KEY).alias("node"), parent.alias("parent"), span.alias("span")
    )


def _add_changes(first: Column, rest: Column) -> Column:
    """Merge the change stats of two path segments. Sums along a cycle are discarded, so overflow to null is safe."""
    return F.struct(
        first["is_described"].alias("is_described"),
        *(
            F.try_add(first[name], rest[name]).alias(name)
            for name in ("length", "changed_sources", "changes")
        ),
        F.greatest(first["latest_change"], rest["latest_change"]).alias(
            "latest_change"
        ),
        F.coalesce(
            first["nearest_depth"], first["length"] + rest["nearest_depth"]
        ).alias("nearest_depth"),
    )


def _break_cycles(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the nodes that reach a cycle, giving those on the cycle a null parent and the whole cycle's totals."""
    cyclic_paths = paths.where(F.col("next").isNotNull())
    cycle_flags = cyclic_paths.select(
        F.col("next").alias("node"), F.lit(True).alias("is_on_loop")
    ).distinct()
    flagged = materialize(
        nodes.join(cyclic_paths.select("node", "lowest"), "node").join(
            cycle_flags, "node", "left"
        )
    )
    sums = (
        F.sum(f"span.{name}").alias(name) for name in ("changed_sources", "changes")
    )
    span = (
        F.col("span")
        .withField("changed_sources", F.col("changed_sources"))
        .withField("changes", F.col("changes"))
    )
    cycle_nodes = with_group_aggregates(
        flagged.where("is_on_loop"), ["lowest"], *sums
    ).select("node", span.alias("span"))
    tail_nodes = flagged.where(F.col("is_on_loop").isNull()).select(
        "node", "parent", "span"
    )
    return tail_nodes.unionByName(cycle_nodes, allowMissingColumns=True)
