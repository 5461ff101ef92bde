"""Community detection on a bipartite member-group graph using label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.sources.scratch import IterationState, materialize

# Scale votes to integers so that their sums do not depend on the order of addition.
_VOTE_SCALE = 1_000_000


def label_propagation(memberships_df: DataFrame) -> DataFrame:
    """Return (member, community) for distinct (member, group) rows. Community ids are member ids.

    In each iteration, every group votes for its members' most common label, weighted by the
    fraction of members that have it. Each member then adopts the label with the most votes. Ties go
    to the label of the higher-degree member. Member pairs are never generated, so a huge group has
    linear cost, and its vote has little weight when its labels are mixed. Members that share no
    group with another member are omitted.

    Iteration continues until no label changes, and it cannot oscillate. Switching to a label with
    more votes increases the sum, over groups, of a convex function of the top label's count. Any
    other switch is to a label that wins the tiebreak, which can happen only finitely many times.
    """
    memberships_df = memberships_df.toDF("member", "group")
    group_sizes_df = (
        memberships_df.groupBy("group")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    edges_df = materialize(lookup(memberships_df, group_sizes_df, ["group"]))

    state = IterationState()
    initial_label = F.struct(
        (-F.count("*")).alias("priority"), F.col("member").alias("founder")
    )
    labels_df = state.save(edges_df.groupBy("member").agg(initial_label.alias("label")))
    while True:
        updated_df = _propagate_labels(edges_df, labels_df).join(
            labels_df.selectExpr("member", "label AS old"), "member"
        )
        labels_df, metrics = state.save_and_measure(
            updated_df, moved=F.expr("count_if(label != old)")
        )
        if not metrics["moved"]:
            return labels_df.selectExpr("member", "label.founder AS community")


def _propagate_labels(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    def get_top_labels(votes_df: DataFrame, key_col: str) -> DataFrame:
        top_label = F.min(F.struct(-F.col("votes"), "label", "votes")).alias("leader")
        return (
            votes_df.groupBy(key_col)
            .agg(top_label)
            .select(key_col, "leader.label", "leader.votes")
        )

    group_votes_df = (
        edges_df.join(labels_df, "member")
        .groupBy("group", "size", "label")
        .agg(F.expr(f"1 + count(*) * {_VOTE_SCALE} DIV size AS votes"))
    )
    candidates_df = lookup(edges_df, get_top_labels(group_votes_df, "group"), ["group"])
    return get_top_labels(
        candidates_df.groupBy("member", "label").agg(F.sum("votes").alias("votes")),
        "member",
    )
