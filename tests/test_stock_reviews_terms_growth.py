"""Stock transfers, review words, promotion terms and growth review against reference queries and by their rules."""

import random

import pytest

from tests.compare import assert_same_rows, duck
from tillroll.plans import growth, promotion_terms, review_words, stock

CASES = [
    (stock.stock_transfer_plan, stock.STOCK_TRANSFER_PLAN_SQL),
    (review_words.low_rating_words, review_words.LOW_RATING_WORDS_SQL),
    (promotion_terms.promotion_terms_audit, promotion_terms.PROMOTION_TERMS_AUDIT_SQL),
    (growth.growth_rate_review, growth.GROWTH_RATE_REVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, tables_root, folder, job, sql):
    root = f"{tables_root}/{folder}"
    assert_same_rows(job(spark, root), duck(root, sql))


def plain_transfers(spare):
    """First warehouse with units left serves the first still lacking, one step at a time."""
    moves = []
    for product in {p for p, *_ in spare}:
        own = sorted((w, units) for p, w, units in spare if p == product)
        left, lacking = [[w, u] for w, u in own if u > 0], [[w, -u] for w, u in own if u < 0]
        while lacking:
            source = left[0] if left else [None, lacking[0][1]]
            units = min(source[1], lacking[0][1])
            moves.append((product, source[0], lacking[0][0], units))
            source[1] -= units
            lacking[0][1] -= units
            left, lacking = [s for s in left if s[1]], [s for s in lacking if s[1]]
    return moves


def test_transfers_match_a_step_by_step_plan(spark):
    rng = random.Random(4)
    spare = [(p, w, rng.randint(-5, 5)) for p in range(40) for w in range(rng.randint(1, 12))]
    found = stock.transfers(spark.createDataFrame(spare, "product_id long, warehouse_id long, spare long"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_transfers(spare), key=repr)


def test_words_ignore_case_accent_form_and_repetition(spark):
    # Made-up reviews.
    reviews = [("a", 1.0, "Café CAFÉ bad"), ("a", 2.0, "cafe, bad!"), ("a", 5.0, "good café"), ("a", 4.0, None), ("b", 5.0, "fine")]
    found = review_words.telling_words(spark.createDataFrame(reviews, "category string, rating double, review_text string"), ["category"])
    counts = {r["word"]: (r["low_reviews"], r["other_reviews"], r["low_total"], r["other_total"]) for r in found.collect()}
    assert counts == {"café": (1, 1, 2, 2), "cafe": (1, 0, 2, 2), "bad": (2, 0, 2, 2)}
