"""Exact prefix filtering for set similarity joins (Xiao, Wang, Lin and Yu, WWW 2008).

With each set's shingles sorted by ascending frequency, the overlap of two sets is bounded by the
number of shingles remaining in either (the `left` column), counting from their first shared one.
Widely quoted passages sort last, so they only pair texts that contain little else.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    posexplode,
    sort_array,
    struct,
)

from obralens.llm.corpus import SaveFn
from obralens.llm.minhash import SimilarityConfig
from obralens.operators.joins import salted_join

MEMBER_COLUMNS = ["node", "component", "size"]


def find_prefix_candidates(
    sets: DataFrame, similarity: SimilarityConfig, save: SaveFn
) -> DataFrame:
    """Return candidate `node` pairs across components, including all with similar `shingles`.

    For each shingle, members of the largest component are never joined to each other, so the cost
    of an already known near-duplicate group is linear in its size.
    """
    prefixes = save(_build_prefixes(sets, similarity), "prefixes")
    stats = (
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("n"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.max(struct("n", "component"))["component"].alias("major"),
            F.min("smallest").alias("smallest"),
            count("*").alias("n_components"),
        )
        .where("n_components > 1")
    )
    remaining = col("left")
    size = col("size")
    other = col("other")
    candidates = salted_join(
        prefixes, save(stats, "summaries"), ["shingle"], "node", how="inner"
    )
    candidates = save(
        candidates.where(similarity.holds(remaining, size, col("smallest"))), "hopeful"
    )

    in_largest = col("component") == col("major")
    others = candidates.where(~in_largest).select(
        "shingle", struct(*MEMBER_COLUMNS, remaining).alias("other")
    )
    return (
        salted_join(candidates, others, ["shingle"], "node", "other", how="inner")
        .where(col("component") != other["component"])
        .where(in_largest | (col("node") < other["node"]))
        .where(similarity.holds(least(remaining, other["left"]), size, other["size"]))
        .select("node", other["node"].alias("partner"))
        .distinct()
    )


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: the shingles where `left` can still meet the similarity threshold.

    Shingles confined to one component cannot add an edge, so they are ranked rarest and dropped.
    """
    postings = sets.withColumn("size", F.size("shingles"))
    postings = postings.select(*MEMBER_COLUMNS, explode("shingles").alias("shingle"))
    stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"),
        (F.min("component") != F.max("component")).alias("bridges"),
    )
    rarest_first = sort_array(collect_list(struct("frequency", "shingle")))["shingle"]
    return (
        salted_join(postings, stats.where("bridges"), ["shingle"], "node", how="inner")
        .groupBy(*MEMBER_COLUMNS)
        .agg(count("*").alias("n"), posexplode(rarest_first).alias("place", "shingle"))
        .select("shingle", *MEMBER_COLUMNS, (col("n") - col("place")).alias("left"))
        .where(similarity.holds(col("left"), col("size"), col("left")))
    )
