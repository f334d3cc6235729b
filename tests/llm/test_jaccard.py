"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import pytest

from airledger.llm import jaccard
from airledger.llm.minhash import Banding
from airledger.operators.joins import BROADCAST_SETTING
from tests.builders import collect_sorted_rows
from tests.llm.corpus import TextGenerator, documents


def cluster_brute_force(
    rows: list[tuple], threshold: float = 0.8, n: int = 5
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        starts = range(max(len(words) - n + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + n]) for start in starts}
    adjacency = {
        a: [
            b
            for b, y in shingles.items()
            if a != b and x and len(x & y) / len(x | y) >= threshold
        ]
        for a, x in shingles.items()
    }
    cluster_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += adjacency[node]
    return [
        (doc_id, cluster_ids[doc_id], len(adjacency[doc_id]))
        for doc_id in sorted(shingles)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return duplicates, many variants on both sides of the threshold, a chain, and edge cases."""
    generator = TextGenerator(seed=7)
    base = generator.words(120)
    stream = generator.words(400)
    long_doc = generator.words(100_000)
    numbered = [f"w{n}" for n in range(14)]
    texts = [" ".join(base)] * 30 + [
        " ".join(stream[n : n + 150]) for n in range(0, 250, 10)
    ]
    for variant in range(90):
        edit_positions = generator.dice.sample(range(120), 1 + variant % 3)
        texts.append(
            " ".join(
                f"v{variant}" if n in edit_positions else w for n, w in enumerate(base)
            )
        )
    texts += [" ".join(long_doc), " ".join(long_doc[500:]), " ".join(long_doc[:50_000])]
    texts += [" ".join(numbered), " ".join(numbered[:12]), "a " * 50, "A\n" * 9]
    texts += [None, None, "", "", " ", "two words", "Two  words", "two words more"]
    texts += [generator.prose(60) for _ in range(30)]
    generator.dice.shuffle(texts)
    return list(enumerate(texts, -3))


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    assert Banding(192 // (banding.rows + 1), banding.rows + 1).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_clusters_and_edge_counts_match_brute_force(spark, rows):
    docs = documents(spark, [*rows, *rows[:20], (None, "two words")])
    assert collect_sorted_rows(jaccard.similarity_classes(docs)) == cluster_brute_force(
        rows
    )


def test_splitting_group_into_tiles_preserves_all_edges(spark, rows, configure):
    configure(
        {BROADCAST_SETTING: -1, "spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    )
    clusters_df = jaccard.similarity_classes(
        documents(spark, rows), threshold=0.7, n=3, block_size=16
    )
    assert collect_sorted_rows(clusters_df) == cluster_brute_force(rows, 0.7, 3)


def test_highly_similar_group_skips_pairwise_verification(spark, monkeypatch):
    candidate_counts, verify = [], jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    text = TextGenerator().prose(200)
    docs = documents(spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(3000)])
    clusters_df = jaccard.similarity_classes(docs, block_size=16)
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, 0, 2999) for doc_id in range(3000)
    ]
    assert candidate_counts == [0]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = TextGenerator().prose(100)
    edge_cases = [(4, "alone"), (4, "alone"), (5, None), (None, "x")]
    docs = documents(spark, [(3, text), (2, f"{text} more"), *edge_cases])
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "class_id") == [
        (2, "other"),
        (4, "other"),
        (5, "other"),
    ]


@pytest.mark.parametrize(
    "some", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_input_without_ngrams_has_no_edges(spark, some):
    assert collect_sorted_rows(
        jaccard.similarity_classes(documents(spark, some))
    ) == cluster_brute_force(some)
