"""Near-duplicate document detection using MinHash with tensored banding and exact verification.

1. Deduplicate documents with identical shingle sets.
2. Drop half keys unique to one set, and use each pair of remaining half keys as an LSH bucket key.
3. Verify each bucket member against the bucket's hub only, so the cost is linear in bucket size.
4. If a hub's neighbours end up in different components, find the matches among them with an exact
   prefix filter. Buckets are never capped or self-joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
    transform,
)

from obralens.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    SaveFn,
    encode_nullable_id,
    decode_nullable_id,
    with_document_keys,
    configure_corpus_session,
    saved,
    scratch_tables,
)
from obralens.llm.minhash import (
    SimilarityConfig,
    TensoringConfig,
    shingle_set,
    minhash_sketch,
)
from obralens.llm.prefix_filter import find_prefix_candidates
from obralens.operators.components import connected_components
from obralens.operators.joins import build_batch_key_filter, salted_join, shuffle_join
from obralens.operators.ordering import first_per_key


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tensoring: TensoringConfig = TensoringConfig(),
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is tokenised on whitespace, with A-Z lowercased. A text shorter than one shingle yields a
    single shingle. A null or empty text has no shingles and matches nothing. `component_id` is the
    smallest id in the connected component (nulls last), and `kept` is true if it equals the row's
    id. Rows that share an id are evaluated separately by their text. Other columns are ignored.
    """
    texts = with_document_keys(documents).select(*DOCUMENT_KEY_COLUMNS, "row.text")
    sketched = texts.withColumn(
        "sketch", minhash_sketch("text", similarity.shingle_words, tensoring)
    )
    with scratch_tables(configure_corpus_session(documents.sparkSession)) as save:
        sketches = save(sketched.select(*DOCUMENT_KEY_COLUMNS, "sketch.*"), "sketches")
        deduped = first_per_key(
            sketches.where("n_shingles > 0"), ["fingerprint"], DOCUMENT_KEY_COLUMNS
        )
        unique_sketches = save(
            deduped.withColumn("node", monotonically_increasing_id()), "distinct"
        )
        hub_edges = save(_build_hub_edges(unique_sketches, save), "spokes")
        nodes = hub_edges.select(explode(array("node", "hub")).alias("node")).distinct()
        candidates = save(
            shuffle_join(nodes, unique_sketches.drop("halves"), ["node"]), "linkable"
        )
        shingle_sets = save(_load_shingle_sets(texts, candidates, similarity), "sets")

        components = _find_components(hub_edges, shingle_sets, similarity, save)
        members = save(shuffle_join(components, candidates, ["node"]), "members")
        return saved(_assign_component_ids(sketches, members, save), "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows `find_near_duplicate_groups` keeps, one arbitrary row per id and text."""
    duplicates = find_near_duplicate_groups(documents, similarity).where("NOT kept")
    duplicate_keys = duplicates.select(
        encode_nullable_id("doc_id").alias("id"), "text_hash", "kept"
    ).distinct()
    deduped = with_document_keys(documents).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return (
        shuffle_join(deduped, duplicate_keys, DOCUMENT_KEY_COLUMNS)
        .where(isnull("kept"))
        .select("row.*")
    )


def _build_hub_edges(unique_sketches: DataFrame, save: SaveFn) -> DataFrame:
    """Return the distinct edges from each `node` to the `hub` of every bucket it belongs to.

    The hub is the member with the most frequent half keys, as it is most likely to match the rest.
    """
    half_keys = unique_sketches.select("node", explode("halves").alias("half"))
    key_counts = half_keys.groupBy("half").count().where("count > 1")
    shared_keys = (
        salted_join(half_keys, key_counts, ["half"], "node", how="inner")
        .groupBy("node")
        .agg(collect_list("half").alias("halves"), F.sum("count").alias("centrality"))
        .where(size("halves") > 1)
    )

    def build_bucket_keys(half_key: Column, index: Column) -> Column:
        return transform(
            F.slice("halves", 1, index), lambda other: half_key.bitwiseXOR(other)
        )

    buckets = explode(flatten(transform("halves", build_bucket_keys))).alias("bucket")
    bucket_members = save(shared_keys, "shared-halves").select(
        "node", "centrality", buckets
    )
    hubs = (
        bucket_members.groupBy("bucket")
        .agg(
            F.max(struct("centrality", "node"))["node"].alias("hub"),
            count("*").alias("size"),
        )
        .where("size > 1")
    )
    hub_edges = salted_join(bucket_members, hubs, ["bucket"], "node", how="inner")
    return hub_edges.where("node != hub").select("node", "hub").distinct()


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Re-read only the candidates' texts and return `node` and `shingles` for each."""
    candidate_texts = build_batch_key_filter(candidates, DOCUMENT_KEY_COLUMNS)(
        texts
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return shuffle_join(
        candidate_texts, candidates, DOCUMENT_KEY_COLUMNS, "inner"
    ).select("node", shingle_set("text", similarity.shingle_words).alias("shingles"))


def _find_components(
    hub_edges: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    save: SaveFn,
) -> DataFrame:
    """Return `node` and `component` for each shingle set with at least one verified match."""
    matches = save(_verify_pairs(hub_edges, shingle_sets, similarity), "links")
    unresolved = save(
        _find_unresolved_sets(
            hub_edges, connected_components(matches), shingle_sets, save
        ),
        "unsettled",
    )
    candidate_pairs = save(
        find_prefix_candidates(unresolved, similarity, save), "across-groups"
    )
    return connected_components(
        matches.union(_verify_pairs(candidate_pairs, shingle_sets, similarity))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs (`a`, `b`) whose exact similarity meets the threshold; `b` may be a hot key."""
    pairs = shuffle_join(
        pairs.toDF("a", "b"), shingle_sets.toDF("a", "set_a"), ["a"], "inner"
    )
    pairs = salted_join(pairs, shingle_sets.toDF("b", "set_b"), ["b"], "a", how="inner")
    overlap = size(array_intersect("set_a", "set_b"))
    return pairs.where(similarity.holds(overlap, size("set_a"), size("set_b"))).select(
        "a", "b"
    )


def _find_unresolved_sets(
    hub_edges: DataFrame, components: DataFrame, shingle_sets: DataFrame, save: SaveFn
) -> DataFrame:
    """Return the shingles and `component` of a hub's neighbours if they span several components."""
    component = coalesce("component", "node").alias("component")
    labelled_edges = shuffle_join(hub_edges, components, ["node"]).select(
        "hub", "node", component
    )
    labelled_edges = save(labelled_edges, "placed")
    spans_components = F.min("component") != F.max("component")
    unresolved_hubs = (
        labelled_edges.groupBy("hub")
        .agg(spans_components.alias("is_divided"))
        .where("is_divided")
    )
    nodes = salted_join(
        labelled_edges, save(unresolved_hubs, "divided"), ["hub"], "node", how="inner"
    )
    return shuffle_join(
        nodes.select("node", "component").distinct(), shingle_sets, ["node"], "inner"
    )


def _assign_component_ids(
    sketches: DataFrame, members: DataFrame, save: SaveFn
) -> DataFrame:
    """Assign each document the minimum id in its component, or else among its exact duplicates."""
    component_ids = members.groupBy("component").agg(F.min("id").alias("id"))
    labelled_members = salted_join(
        members.drop("id"), component_ids, ["component"], "node"
    )
    min_ids = (
        sketches.where("n_shingles > 0")["fingerprint", "id"]
        .union(labelled_members["fingerprint", "id"])
        .groupBy("fingerprint")
        .agg(F.min("id").alias("smallest"), F.max("id").alias("largest"))
        .where("smallest < largest")
    )
    return (
        salted_join(sketches, save(min_ids, "smallest-ids"), ["fingerprint"], "id")
        .withColumn("component_id", coalesce("smallest", "id"))
        .select(
            decode_nullable_id("id").alias("doc_id"),
            "n_shingles",
            decode_nullable_id("component_id"),
            (col("id") == col("component_id")).alias("kept"),
            "text_hash",
        )
    )
