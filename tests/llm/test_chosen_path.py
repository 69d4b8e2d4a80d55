"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from ringlink.llm import chosen_path
from ringlink.llm.chosen_path import (
    ChosenPath,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ringlink.llm.texts import Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_pass_through,
    create_documents_df,
    generate_words,
)
from tests.support import assert_rows_equal, reference_connected_components


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_deduplicate(rows, shingle_size):
    shingled_docs = [
        (doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    eligible_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingled_docs
        if shingles and doc_id is not None
    ]
    components = reference_connected_components(
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(eligible_docs, 2)
        if 5 * min(len(shingles_a), len(shingles_b))
        >= 4 * max(len(shingles_a), len(shingles_b))
        and 9 * len(shingles_a & shingles_b) >= 4 * (len(shingles_a) + len(shingles_b))
    )
    return [
        (
            doc_id,
            len(shingles),
            (component_id := components.get(doc_id, doc_id)),
            component_id == doc_id,
        )
        for doc_id, shingles in shingled_docs
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize(("size", "leaf_size"), [(5, 256), (2, 6)])
def test_groups_match_brute_force(spark, size, leaf_size):
    rng = random.Random(size)
    texts = [generate_words(rng, 80, vocabulary=40) for _ in range(40)]
    texts += [
        apply_random_edits(rng, original, rng.randrange(8))
        for original in texts[:3]
        for _ in range(40)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        ["One"],
        ["oNE"],
        ["É"],
        ["é"],
        ["one", "one"],
        generate_words(rng, 60_000),
    ]
    texts.append(apply_random_edits(rng, texts[-1], 500))
    rng.shuffle(texts)
    rows = [(index - 50, " ".join(words)) for index, words in enumerate(texts)]
    rows += [(800, rows[0][1]), (800, rows[1][1]), (None, rows[2][1]), *EDGE_CASE_ROWS]
    rows += [(doc_id, blank) for doc_id, _ in rows[:30] for blank in (None, " ")]
    groups = near_duplicate_groups(
        create_documents_df(spark, rows), ChosenPath(size, leaf_size=leaf_size)
    )
    assert_rows_equal(groups, brute_force_deduplicate(rows, size))


def test_word_hash_collisions_do_not_affect_links_or_counts(spark, monkeypatch):
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words: (words.stops - words.starts).astype(np.uint64) % 2,
    )
    rng = random.Random(6)
    texts = [generate_words(rng, rng.randrange(1, 40), vocabulary=9) for _ in range(30)]
    texts += [apply_random_edits(rng, words, 1) for words in texts] + [
        ["a", "b", "a"],
        ["b", "a", "b"],
    ]
    rows = list(
        enumerate([*map(" ".join, texts), "q忸襠", "\\iu9/,ib", "x q忸襠 x \\iu9/,ib"])
    )
    assert_rows_equal(
        near_duplicate_groups(create_documents_df(spark, rows), ChosenPath(2)),
        brute_force_deduplicate(rows, 2),
    )


def test_matches_all_pairs_at_threshold_and_none_below(spark):
    def make_text(pair_id, word_ids):
        return " ".join(f"{pair_id}.{word_id}" for word_id in word_ids)

    # Even pairs share 40 of 50 words, odd ones 40 of 51.
    rows = [(2 * pair_id, make_text(pair_id, range(45))) for pair_id in range(2000)]
    rows += [
        (2 * pair_id + 1, make_text(pair_id, range(5, 50 + pair_id % 2)))
        for pair_id in range(2000)
    ]
    dropped = near_duplicate_groups(
        create_documents_df(spark, rows), ChosenPath(shingle_words=1)
    ).where("NOT kept")
    assert_rows_equal(
        dropped.select("doc_id", "component_id"),
        [(first_id + 1, first_id) for first_id in range(0, 4000, 4)],
    )


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of texts that each comparison pass sends to its tiles."""
    counts, original_tiles = [], chosen_path._tiles
    monkeypatch.setattr(
        chosen_path,
        "_tiles",
        lambda *args: counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    return counts


def test_large_near_duplicate_cluster_requires_linear_work(spark, shipped):
    rng = random.Random(3)
    original = generate_words(rng, 300)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(3000)
    ]
    groups = near_duplicate_groups(
        create_documents_df(spark, rows), ChosenPath(leaf_size=32)
    )
    assert_rows_equal(groups.groupBy("component_id").count(), [(0, 3000)])
    assert sum(shipped) < 10 * len(rows)


def test_separates_clusters_and_templated_texts_below_threshold_without_pairwise_comparison(
    spark, shipped
):
    rng = random.Random(4)
    template = generate_words(rng, 255)
    originals = [template + generate_words(rng, 45) for _ in range(1002)]
    texts = [
        apply_random_edits(rng, original, 1)
        for original in originals[:2]
        for _ in range(1000)
    ] + originals[2:]
    groups = near_duplicate_groups(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        ChosenPath(leaf_size=32),
    )
    assert_rows_equal(
        groups.groupBy("component_id").count(),
        [(0, 1000), (1000, 1000), *((n, 1) for n in range(2000, 3000))],
    )
    assert sum(shipped) < 20 * len(texts)


def test_splitting_large_cluster_preserves_all_links(spark, shipped):
    rng = random.Random(5)
    template = generate_words(rng, 100)
    suffixes = [
        generate_words(rng, rng.randrange(8, 30), vocabulary=12) for _ in range(150)
    ]
    texts = [
        template + apply_random_edits(rng, suffix, rng.randrange(8))
        for suffix in suffixes
        for _ in range(3)
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (7, " ".join(texts[99][1:])),
        (8, None),
        (9, " ".join(texts[9])),
    ]
    assert_rows_equal(
        near_duplicate_groups(
            create_documents_df(spark, rows), ChosenPath(2, leaf_size=4)
        ),
        brute_force_deduplicate(rows, 2),
    )
    _, leader_pass_count, _ = shipped
    assert leader_pass_count > 0


def generate_templated_pages(count):
    """Generate pages of 100 fixed words and 20 slots, each filled with one of four phrases."""
    rng = random.Random(7)
    slots = [
        (generate_words(rng, 5), [generate_words(rng, 3) for _ in range(4)])
        for _ in range(20)
    ]
    return [
        [
            word
            for fixed_words, phrases in slots
            for word in fixed_words + rng.choice(phrases)
        ]
        for _ in range(count)
    ]


def test_prefilter_separates_templates_with_common_phrases_without_shuffling_text(
    spark, monkeypatch
):
    row_counts = []
    original_prefilter = chosen_path._screened

    def prefilter_and_count(tiles, *args):
        candidates = chosen_path.materialise_to_parquet(
            original_prefilter(tiles, *args)
        )
        row_counts.append((tiles.count(), candidates.count()))
        return candidates

    monkeypatch.setattr(chosen_path, "_screened", prefilter_and_count)
    texts, rng = generate_templated_pages(800), random.Random(8)
    texts += [
        words + generate_words(rng, 30 + index)
        for index, words in enumerate(texts[:20])
    ]
    rows = list(enumerate(map(" ".join, texts)))
    assert_rows_equal(
        near_duplicate_groups(create_documents_df(spark, rows), ChosenPath(2)),
        brute_force_deduplicate(rows, 2),
    )
    unfiltered_count, filtered_count = map(sum, zip(*row_counts))
    assert filtered_count < len(rows) < unfiltered_count / 10


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated = drop_near_duplicates(
        create_documents_df(
            spark, [(2, "same text"), (1, "SAME  text"), *EDGE_CASE_ROWS]
        )
    ).collect()
    assert sorted(map(repr, (row[:2] for row in deduplicated))) == sorted(
        map(repr, {(1, "SAME  text"), *EDGE_CASE_ROWS})
    )
    assert_other_columns_pass_through(deduplicated)
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_deduplication_does_not_shuffle_text_when_ids_are_unique(spark):
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, [(2, "same text"), (1, "same text"), (3, "other")])
    )
    assert (
        "hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(deduplicated.select("doc_id"), [(1,), (3,)])


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPath(recall=0.9).trees
        < ChosenPath().trees
        < ChosenPath(recall=0.99999).trees
    )
    assert ChosenPath(percent=100).trees == 1
    with pytest.raises(ValueError, match="Out of range"):
        ChosenPath(recall=1)
