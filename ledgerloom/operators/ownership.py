"""Traverses the ownership hierarchy, which may be arbitrarily deep and may contain cycles.

The traversal uses pointer jumping: level ``k`` maps every entity to its ancestor ``2**k`` steps
up, or to its root if that is nearer. The number of levels is therefore logarithmic in the depth,
each has one row per entity, and the transitive closure is never built.

Levels are materialized, so their sizes are known. A join on the ancestor is then either a
broadcast join or a plain shuffle join, in which Spark splits partitions skewed by large owners.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import as_money, totals
from ledgerloom.functions.periods import ENTITY_YEAR_KEYS
from ledgerloom.operators.chart import PROFIT_AND_LOSS_TYPES, classify_lines
from ledgerloom.operators.group_totals import with_group_totals
from ledgerloom.operators.management import earned_revenue, incurred_expenses
from ledgerloom.sources.scratch import materialize, materialize_and_measure


def entity_group_roots(entities: DataFrame) -> DataFrame:
    """Return each entity's ultimate owner, its depth and the size of that owner's group.

    ``status`` is ``ok``, ``missing_parent`` if the root references an owner that does not exist,
    or ``ring`` if the ownership chain reaches a cycle, in which case the other columns are null.
    """
    final_level = _build_ancestor_levels(entities)[-1]
    resolved = final_level.filter(F.col("status").isNotNull()).select(
        "entity_id",
        F.col("ancestor").alias("root_entity_id"),
        F.col("steps").cast("int").alias("depth"),
        "status",
    )
    unresolved = _filter_unresolved(final_level).select(
        "entity_id", F.lit("ring").alias("status")
    )
    with_group_size = with_group_totals(
        resolved, ["root_entity_id"], {"group_size": F.count("*")}
    )
    return with_group_size.unionByName(unresolved, allowMissingColumns=True)


def group_consolidation(
    entities: DataFrame, lines: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Consolidate each entity's annual results with those of its direct and indirect subsidiaries.

    Each member counts once and in full. The members of a cycle own each other, so they all report
    the results of the whole cycle and all of its descendants.
    """
    standalone_results = materialize(
        classify_lines(lines, accounts, *PROFIT_AND_LOSS_TYPES)
        .groupBy(*ENTITY_YEAR_KEYS)
        .agg(earned_revenue().alias("revenue"), incurred_expenses().alias("expenses"))
        .join(entities, "entity_id", "left_semi")
        .withColumn("members", F.lit(1).cast("bigint")),
        "own-results",
    )
    levels = _build_ancestor_levels(entities, resolve_rings=True)
    entity_to_cycle, cycle_members = _find_cycles(levels[-1])

    # Before level k, an entity's totals cover descendants fewer than 2**k steps away. Propagating
    # these totals 2**k steps up doubles the depth covered.
    subtree_totals = standalone_results.join(cycle_members, "entity_id", "left_anti")
    cycle_ancestors = cycle_members.select(F.col("entity_id").alias("ancestor"))
    for level in levels[:-1]:
        ancestor_edges = _filter_unresolved(level).join(
            cycle_ancestors, "ancestor", "left_anti"
        )
        target_ids = F.explode(F.array("entity_id", "ancestor"))
        propagated = subtree_totals.join(
            ancestor_edges, "entity_id", "left"
        ).withColumn("entity_id", target_ids)
        subtree_totals = _aggregate_results(
            propagated.filter(F.col("entity_id").isNotNull()), "entity_id"
        )
    cycle_totals = _aggregate_results(
        standalone_results.join(entity_to_cycle, "entity_id"), "ring"
    ).join(cycle_members, "ring")

    profit = as_money(F.col("revenue") - F.col("expenses"))
    return (
        subtree_totals.unionByName(cycle_totals.drop("ring"))
        .select(
            *ENTITY_YEAR_KEYS,
            F.col("members").alias("active_members"),
            F.col("revenue").alias("group_revenue"),
            F.col("expenses").alias("group_expenses"),
            profit.alias("group_profit"),
        )
        .join(
            standalone_results.select(*ENTITY_YEAR_KEYS, profit.alias("own_profit")),
            list(ENTITY_YEAR_KEYS),
            "left",
        )
        .fillna({"own_profit": 0})
    )


def _aggregate_results(results: DataFrame, group_key: str) -> DataFrame:
    return results.groupBy(group_key, "year").agg(
        F.sum("members").alias("members"), *totals("revenue", "expenses")
    )


def _filter_unresolved(level: DataFrame) -> DataFrame:
    return level.filter(F.col("status").isNull())


def _build_ancestor_levels(
    entities: DataFrame, resolve_rings: bool = False
) -> list[DataFrame]:
    """Build levels until no more entities resolve to a root; any that remain lead into a cycle.

    Each level has the ``ancestor`` reached, the ``steps`` to it, the root's ``status`` once known,
    and the ``lowest`` id visited. With ``resolve_rings``, iteration continues until every
    unresolved entity has reached its cycle and visited that cycle's lowest id.
    """
    is_unresolved = F.col("status").isNull()
    metric_exprs = [F.count_if(is_unresolved)]
    if resolve_rings:
        # The lowest visited ids can only decrease, so an unchanged sum means none has changed.
        metric_exprs.append(
            F.sum(F.when(is_unresolved, F.col("lowest")).cast("decimal(28,0)"))
        )
    level, metrics = materialize_and_measure(
        _get_direct_owners(entities), "owners", metric_exprs
    )
    levels = [level]
    while metrics[0] > 0:
        previous_metrics = metrics
        level, metrics = materialize_and_measure(
            _pointer_jump(level), "owners", metric_exprs
        )
        levels.append(level)
        if metrics == previous_metrics and (
            not resolve_rings or _ancestors_converged(*levels[-2:])
        ):
            return levels[:-1]
    return levels


def _get_direct_owners(entities: DataFrame) -> DataFrame:
    owners = entities.select(F.col("entity_id").alias("owner"))
    has_owner = F.col("owner").isNotNull()
    root_status = F.when(F.col("parent_entity_id").isNull(), "ok").otherwise(
        "missing_parent"
    )
    return entities.join(
        owners, F.col("parent_entity_id") == F.col("owner"), "left"
    ).select(
        "entity_id",
        F.coalesce("owner", "entity_id").alias("ancestor"),
        has_owner.cast("bigint").alias("steps"),
        F.when(~has_owner, root_status).alias("status"),
        F.col("entity_id").alias("lowest"),
    )


def _pointer_jump(level: DataFrame) -> DataFrame:
    ancestor_lookup = level.select(
        F.col("entity_id").alias("ancestor"), F.struct("*").alias("onward")
    )
    updated = (
        _filter_unresolved(level)
        .join(ancestor_lookup, "ancestor")
        .select(
            "entity_id",
            "onward.ancestor",
            (F.col("steps") + F.col("onward.steps")).alias("steps"),
            "onward.status",
            F.least("lowest", "onward.lowest").alias("lowest"),
        )
    )
    return level.filter(F.col("status").isNotNull()).unionByName(updated)


def _ancestors_converged(previous_level: DataFrame, current_level: DataFrame) -> bool:
    """Check whether the unresolved ancestor set stopped shrinking, leaving only cycle members."""
    before, after = (
        _filter_unresolved(level).select("ancestor").distinct()
        for level in (previous_level, current_level)
    )
    return before.count() == after.count()


def _find_cycles(final_level: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entities that reach a cycle and the entities that are members of one.

    In both results, ``ring`` identifies the cycle by its lowest entity id.
    """
    unresolved = _filter_unresolved(final_level)
    cycle_ids = unresolved.select(
        F.col("entity_id").alias("ancestor"), F.col("lowest").alias("ring")
    )
    entity_to_cycle = materialize(unresolved.join(cycle_ids, "ancestor"), "rings")
    cycle_members = entity_to_cycle.select(
        F.col("ancestor").alias("entity_id"), "ring"
    ).distinct()
    return entity_to_cycle.select("entity_id", "ring"), cycle_members
