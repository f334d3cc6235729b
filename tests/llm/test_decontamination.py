"""Decontamination detects injected benchmark items and their variants, but not clean documents."""

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import latent, queries
from tests.builders import make_df
from tests.llm.corpus import TextGenerator, documents

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


@pytest.fixture(scope="module")
def planted():
    """Return benchmark items, documents, and the contaminated (doc_id, item_id) pairs."""
    generator = TextGenerator(seed=5)
    items = [generator.words(40) for _ in range(60)]
    # Half of an item counts as contamination only if its answer also appears.
    half_masked = [word if n % 2 else "x" for n, word in enumerate(items[5])]
    variants = [
        items[0],
        [f"{word.upper()},\n" for word in items[1]],
        [word if n % 6 else "reworded" for n, word in enumerate(items[2])],
        [word if n % 3 else f"{word} padding" for n, word in enumerate(items[3])],
        items[4][10:30],
        [*half_masked, "so", "42", "litres"],
        [*half_masked, "so", "41", "litres"],
        items[7][::-1],
    ]
    texts = [
        " ".join([generator.prose(70 + n), *variant, generator.prose(50)])
        for n, variant in enumerate(variants)
    ]
    texts += [generator.prose(150_000) + " " + " ".join(items[8]), " ".join(items[9])]
    texts += [None, "", "?!", *(generator.prose(300) for _ in range(100))]
    benchmark = [(n, " ".join(words), "42 litres") for n, words in enumerate(items)]
    benchmark += [benchmark[0], (60, None, None), (61, "", "x"), (None, "...", None)]
    return benchmark, list(enumerate(texts)), [(n, n) for n in (0, 1, 2, 3, 4, 5, 8, 9)]


def pad_with_rare_words(generator: TextGenerator, words: list[str]) -> str:
    """Surround ``words`` with synthetic rare words that outweigh them."""
    prefix, suffix = (
        [f"x{generator.dice.getrandbits(40)}" for _ in range(50)] for _ in range(2)
    )
    return " ".join([*prefix[generator.dice.randint(0, 50) :], *words, *suffix])


def test_distributed_principal_axes_match_exact_svd(spark):
    rng = np.random.default_rng(0)
    topics = [[f"w{topic}x{n}" for n in range(14)] for topic in range(5)]
    texts = [" ".join(rng.choice(topics[n % 5], 12, replace=False)) for n in range(200)]
    texts_df = make_df(
        spark, "text string, weight double", [(text, 1.0) for text in texts]
    )
    words = latent.extract_normalized_words(pa.array(texts))
    space = latent.TfidfSpace(np.unique(words.hashes()), latent.Rarity.count(texts_df))

    matrix = np.zeros((len(texts), len(space.terms)))
    hashes = words.hashes()
    matrix[np.arange(len(hashes)) // 12, space.columns(hashes)] = space.rarity.of(
        hashes
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    axes = space.principal_axes(texts_df.repartition(3), rank=5, passes=3)
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:5]
    assert np.linalg.norm(matrix @ axes, axis=0) == pytest.approx(
        singular_values, rel=1e-3
    )
    [(_, projected)] = space.project(latent.WordBlocks(words), axes)
    assert projected == pytest.approx(matrix @ axes, abs=1e-5)
