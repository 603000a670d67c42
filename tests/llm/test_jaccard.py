from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import length

from rowtide.llm import candidates
from rowtide.llm.jaccard import drop_near_duplicates, find_near_duplicates
from rowtide.llm.partenum import PartEnum
from tests.llm import plain
from tests.llm.corpora import (
    assert_other_columns_preserved,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import bag


def generate_near_duplicates(seed, n_groups):
    """Generate texts of varying length with chained edits, so many pairs fall just above or below the threshold."""
    rng, texts = Random(seed), []
    passage = generate_text(rng, 30)
    for _ in range(n_groups):
        variants = [
            generate_text(rng, rng.choice([1, 3, 6, 8, 12, 20, 45, 150]))
            + rng.choice(["", f" {passage}"])
        ]
        for _ in range(rng.choice([0, 1, 3, 12])):
            source = rng.choice(variants)
            extended = f"{source} {generate_text(rng, 1 + source.count(' ') // 4)}"
            variants.append(
                rng.choice(
                    [
                        extended,
                        apply_random_edits(rng, source, 1 + source.count(" ") // 30),
                    ]
                )
            )
        texts += variants
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("scheme", "fan_out"),
    [(PartEnum(), 3), (PartEnum(50, 1), 100), (PartEnum(90, 2, 4, 2), 6)],
)
def test_every_similar_pair_shares_a_clique(spark, monkeypatch, scheme, fan_out):
    monkeypatch.setattr(candidates, "SIGNATURES_PER_BUCKET", 5000)
    monkeypatch.setattr(candidates, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(candidates, "_SAMPLE_ONE_IN", 3)
    texts = [text for text in generate_near_duplicates(1, 200) if text]
    df = documents(spark, list(enumerate(texts)), "set_id BIGINT, text STRING")
    cliques = defaultdict(set)
    for row in candidates.find_candidate_cliques(
        df.withColumn("bytes", length("text")), scheme
    ).collect():
        cliques[row.set_id].add(row.clique)
    pairs = plain.similar_pairs(
        [plain.shingles(text, scheme.shingle_words) for text in texts], scheme.percent
    )
    assert len(pairs) > 100 and all(
        cliques[left] & cliques[right] for left, right in pairs
    )


def test_shared_passage_alone_produces_no_candidates(spark):
    rng = Random(2)
    passage = generate_text(rng, 40)
    rows = [(set_id, f"{generate_text(rng, 300)} {passage}") for set_id in range(200)]
    df = documents(spark, rows, "set_id BIGINT, text STRING")
    assert candidates.find_candidate_cliques(
        df.withColumn("bytes", length("text")), PartEnum()
    ).isEmpty()


def test_clusters_match_all_pairs_reference(spark):
    rows = [*enumerate(generate_near_duplicates(3, 150)), *edge_case_rows()]
    result = find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert bag(result.select("doc_id", "n_shingles", "component_id")) == bag(
        plain.near_duplicate_clusters(rows)
    )
    assert_other_columns_preserved(result)


def test_keeps_one_row_per_cluster_with_many_exact_duplicates(spark, tiny_slices):
    rng = Random(4)
    original = generate_text(rng, 120)
    texts = [
        *generate_near_duplicates(5, 30),
        *(apply_random_edits(rng, original, rng.randint(0, 8)) for _ in range(150)),
    ]
    rows = [
        *enumerate(filter(None, texts)),
        *[(0, texts[0])] * 100,
        (None, original),
        (-1, None),
        (-2, " "),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert bag(deduped_df.select("doc_id")) == bag(
        {row[2:] for row in plain.near_duplicate_clusters(rows)}
    )
    assert_other_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
