"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

The join uses prefix filtering based on PPJoin+ (Xiao, Wang, Lin and Yu, 2008). With all shingles
ordered rarest first, two similar sets must share one of their first few. Only those *prefix*
shingles are used as join keys, and length, positional and suffix filters prune the candidate pairs
before any two sets are compared.

To avoid all-pairs comparison within a cluster, the sets containing a prefix shingle are first
paired with one representative. After that, only sets still in different clusters are paired,
since a link within a cluster does not change the result. No pair is compared twice.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs, explode_records
from shelfcast.llm.components import connected_components, with_component
from shelfcast.llm.corpus import Corpus, Materializer, working_tables
from shelfcast.llm.shingles import find_shared_shingles
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import materialize

# Number of hash buckets in the suffix filter. Shingles are bucketed the same way for every set.
_SUFFIX_PARTS = 16

# A shingle with more postings than this is salted to spread its pairs across several tasks.
_POSTINGS_PER_SLICE = 1000

_POSTING_COLUMNS = ["row_key", "size", "remaining", "parts"]


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle ``width`` in words, and the minimum Jaccard ``percent`` that links two texts."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and a percentage from 1 to 100"
            )

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether the overlap and sizes meet the Jaccard threshold."""
        return (
            f"100 * {overlap} >= {self.percent} * ({size} + {other_size} - {overlap})"
        )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


@dataclass(frozen=True)
class NearDuplicates:
    """A corpus's clusters under a ``SimilarityConfig``, as returned by ``find_near_duplicates``."""

    corpus: Corpus
    members: DataFrame
    verified: DataFrame
    every_link: bool

    def classes(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, its cluster's smallest id."""
        with_id = self.corpus.with_doc_id(self.members, "row_key", "doc_id")
        with_component_id = self.corpus.with_doc_id(
            with_id, "component", "component_id"
        )
        return with_component_id.select("doc_id", "n_shingles", "component_id")

    def links(self) -> DataFrame:
        """Return enough links (``doc_id``, ``other_id``, ``jaccard``) to connect each cluster."""
        with_id = self.corpus.with_doc_id(self.verified, "one", "doc_id")
        with_other_id = self.corpus.with_doc_id(with_id, "other", "other_id")
        return with_other_id.select("doc_id", "other_id", "jaccard")

    def link_counts(self) -> DataFrame:
        """Return ``n_links``, each document's number of neighbours. Requires ``every_link``."""
        if not self.every_link:
            raise ValueError("links inside a class were skipped; ask for every_link")
        copy_counts = self.members.groupBy("eldest").agg(F.count("*").alias("copies"))
        symmetric_links = self.verified.filter("NOT twins").select(
            explode_records(
                [{"eldest": "one", "to": "other"}, {"eldest": "other", "to": "one"}]
            )
        )
        neighbours = lookup_join(
            symmetric_links, copy_counts.toDF("to", "copies"), ["to"]
        ).drop("to")
        by_canonical_key = neighbours.unionByName(copy_counts).groupBy("eldest")
        counts = by_canonical_key.agg(*aliased_exprs(n_links="sum(copies) - 1"))
        with_counts = lookup_join(self.members, counts, ["eldest"])
        return self.corpus.with_doc_id(with_counts, "row_key", "doc_id").select(
            "doc_id", "n_links"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the corpus, keeping each cluster's first document with all its columns."""
        return self.corpus.without(
            self.members.filter("row_key != component").select("row_key")
        )


def _find_candidate_sets(
    shared_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Collect the shared shingle runs, rarest first, of each set that could meet the threshold.

    Sets that link with each other and are indistinguishable to all other sets (``twins``) get the
    same signature in the ``shape`` column.
    """
    runs = F.sort_array(F.collect_list(F.struct("frequency", "shingle", "weight")))
    sets = shared_shingles.groupBy("row_key", "size").agg(
        runs.alias("runs"), F.sum("weight").alias("shared")
    )
    discriminator = f"if({config.reached('shared', 'size', 'size')}, 0L, row_key)"
    signature = f"struct(size, xxhash64(runs) AS high, hash(runs) AS low, {discriminator} AS own)"
    return derive(
        sets.filter(f"100 * shared >= {config.percent} * size"), shape=signature
    )


def _build_prefix_postings(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build a posting per prefix run, with the total and per-bucket weight from that run onwards.

    Shingles unique to a set are the rarest, so they count towards its prefix but get no postings.
    """
    suffix_window = (
        Window.partitionBy("row_key")
        .orderBy(F.desc("frequency"), F.desc("shingle"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket = F.pmod("shingle", F.lit(_SUFFIX_PARTS))
    weights = (
        F.when(bucket == i, F.col("weight")).otherwise(0) for i in range(_SUFFIX_PARTS)
    )
    suffixes = sets.select("row_key", "size", F.inline("runs")).select(
        "shingle",
        "row_key",
        "size",
        F.sum("weight").over(suffix_window).alias("remaining"),
        F.array(*(F.sum(weight).over(suffix_window) for weight in weights)).alias(
            "parts"
        ),
    )
    return suffixes.filter(f"100 * remaining >= {config.percent} * size")


def _passes_filters(config: SimilarityConfig) -> Column:
    """Check if postings ``a`` and ``b`` can meet the threshold, given no earlier shared shingle."""
    length = "least(a.size, b.size)"
    positional = "least(a.remaining, b.remaining)"
    suffix = " + ".join(
        f"least(a.parts[{i}], b.parts[{i}])" for i in range(_SUFFIX_PARTS)
    )
    bounds = (length, positional, f"({suffix})")
    return F.expr(
        " AND ".join(config.reached(bound, "a.size", "b.size") for bound in bounds)
    )


def _distinct_pairs(postings: DataFrame) -> DataFrame:
    endpoints = aliased_exprs(
        one="least(a.row_key, b.row_key)", other="greatest(a.row_key, b.row_key)"
    )
    return postings.select(*endpoints).filter("one != other").distinct()


def _pair_with_representatives(
    postings: DataFrame, config: SimilarityConfig, checkpoint: Materializer
) -> DataFrame:
    """Pair each posting of a prefix shingle with the one that has the largest relative suffix."""
    posting = F.struct(*_POSTING_COLUMNS)
    rank = F.expr("struct(-remaining / size, row_key)")
    representatives = checkpoint(
        postings.groupBy("shingle").agg(F.min_by(posting, rank).alias("a"))
    )
    pairs = lookup_join(
        postings.select("shingle", posting.alias("b")),
        representatives,
        ["shingle"],
        "inner",
    )
    return _distinct_pairs(pairs.filter(_passes_filters(config)))


def _pair_across_clusters(
    postings: DataFrame,
    labels: DataFrame,
    config: SimilarityConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Pair postings outside a shingle's largest cluster with its postings in any other cluster."""
    labelled = checkpoint(with_component(postings, labels, "row_key", "component"))
    multi_cluster_shingles = checkpoint(
        labelled.groupBy("shingle", "component")
        .agg(*aliased_exprs(holders="count(*)", smallest="min(size)"))
        .groupBy("shingle")
        .agg(
            *aliased_exprs(
                classes="count(*)",
                largest_class="max_by(component, struct(holders, component))",
                smallest="min(smallest)",
                slices=f"ceil(sum(holders) / {_POSTINGS_PER_SLICE})",
            )
        )
        .filter("classes > 1")
    )
    candidates = lookup_join(
        labelled, multi_cluster_shingles, ["shingle"], "inner"
    ).filter(config.reached("remaining", "size", "smallest"))
    posting = F.struct(
        *_POSTING_COLUMNS, "component", F.expr("component = largest_class AS inside")
    )
    salted = candidates.select(
        "shingle",
        F.expr("pmod(xxhash64(row_key), slices) AS slice"),
        posting.alias("b"),
    )
    replicated = candidates.filter("component != largest_class").select(
        "shingle",
        F.expr("explode(sequence(0, slices - 1)) AS slice"),
        posting.alias("a"),
    )
    pairs = replicated.join(salted, ["shingle", "slice"])
    cross_cluster_pairs = pairs.filter("b.inside OR a.component < b.component")
    return _distinct_pairs(cross_cluster_pairs.filter(_passes_filters(config)))


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each pair's exact ``jaccard`` and ``linked`` flag by merging its two run lists."""
    set_lookup = sets.select("row_key", F.struct("size", "runs"))
    for endpoint in ("one", "other"):
        pairs = lookup_join(
            pairs, set_lookup.toDF(endpoint, f"{endpoint}_set"), [endpoint]
        )
    merged = derive(pairs, merged="sort_array(concat(one_set.runs, other_set.runs))")
    intersection = "filter(merged, (run, place) -> run = get(merged, place + 1))"
    overlap = f"reduce({intersection}, 0L, (total, run) -> total + run.weight)"
    return derive(merged, overlap=overlap).select(
        "one",
        "other",
        *aliased_exprs(
            jaccard="overlap / (one_set.size + other_set.size - overlap)",
            linked=config.reached("overlap", "one_set.size", "other_set.size"),
        ),
    )


def _link_sets(
    sets: DataFrame,
    config: SimilarityConfig,
    every_link: bool,
    checkpoint: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links between the sets and their connected component labels."""
    postings = checkpoint(_build_prefix_postings(sets, config))

    initial_pairs = checkpoint(_pair_with_representatives(postings, config, checkpoint))
    initial_links = checkpoint(_verify_pairs(initial_pairs, sets, config)).filter(
        "linked"
    )
    labels = connected_components(initial_links.select("one", "other"), checkpoint)

    pruning_labels = labels.limit(0) if every_link else labels
    cross_cluster_pairs = _pair_across_clusters(
        postings, pruning_labels, config, checkpoint
    )
    new_pairs = checkpoint(
        cross_cluster_pairs.join(initial_pairs, ["one", "other"], "left_anti")
    )
    new_links = checkpoint(_verify_pairs(new_pairs, sets, config)).filter("linked")
    labels = connected_components(new_links.select("one", "other"), checkpoint, labels)
    return initial_links.unionByName(new_links).drop("linked"), labels


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    every_link: bool = False,
) -> NearDuplicates:
    """Cluster documents into the connected components of their Jaccard similarity graph.

    Clusters are always exact. With ``every_link``, links within a cluster are verified too, so all
    links between distinct sets are listed; their number can be quadratic in the cluster size.

    Each document is a set of 64-bit shingle hashes, computed with ASCII letters lowercased. A text
    shorter than a shingle counts as one shingle. A text that is null or has no words gets an empty
    set and a singleton cluster. Long texts are not truncated. Duplicate rows are treated like any
    other copies, null ids sort last, other columns are ignored, and empty input gives empty output.
    """
    corpus = Corpus.of(documents)
    with working_tables(corpus.spark, "jaccard") as checkpoint:
        sizes, shared_shingles = find_shared_shingles(corpus, config.width, checkpoint)
        sets = checkpoint(_find_candidate_sets(shared_shingles, config))
        canonical_keys = checkpoint(
            sets.groupBy("shape").agg(F.min("row_key").alias("eldest"))
        )
        sets = checkpoint(lookup_join(sets, canonical_keys, ["shape"]).drop("shape"))
        links, labels = _link_sets(
            sets.filter("row_key = eldest"), config, every_link, checkpoint
        )

        duplicate_sets = sets.filter("row_key != eldest")
        duplicate_links = duplicate_sets.select(
            *aliased_exprs(
                one="eldest", other="row_key", jaccard="shared / (2 * size - shared)"
            ),
            F.lit(True).alias("twins"),
        )
        members = (
            corpus.texts.join(sizes, "row_key", "left")
            .join(duplicate_sets.select("row_key", "eldest"), "row_key", "left")
            .select(
                "row_key",
                *aliased_exprs(
                    n_shingles="zeroifnull(size)", eldest="nvl(eldest, row_key)"
                ),
            )
        )
        members = with_component(members, labels, "eldest", "component")
        return NearDuplicates(
            corpus,
            materialize(members, "classes"),
            materialize(
                derive(links, twins="false").unionByName(duplicate_links), "links"
            ),
            every_link,
        )
