import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force as brute
from tests.support import make_lines, collect_rows
from topicmill.functions.text import bucket_of, clean_text, token_buckets, tokens
from topicmill.operators.corpus import sample_reviews, normalize, prepare
from topicmill.operators.relational import create_local_df


def evaluate(spark, column_fn, texts):
    return [
        value
        for (value,) in make_lines(spark, texts)
        .select(column_fn(col("text")))
        .collect()
    ]


def test_cleaning_removes_special_characters_inside_words(spark):
    cases = {
        "Don't  STOP -- now!\nOK_1": "dont stop now ok_1",
        "Café well-made": "caf wellmade",
        "a\N{NO-BREAK SPACE}b\vc": "ab c",
        "\N{KELVIN SIGN}İ": "",
        None: None,
    }
    assert evaluate(spark, clean_text, cases) == list(cases.values())
    assert evaluate(spark, clean_text, cases.values()) == list(cases.values())


def test_unicode_cleaning_keeps_letters_and_numbers_of_all_scripts(spark):
    cases = {
        "Café!": "café",
        "ΟΔΟΣ, ٣": "οδος ٣",
        "e\N{COMBINING ACUTE ACCENT}\N{EM SPACE}x 😀": "ex",
    }
    assert evaluate(spark, lambda text: clean_text(text, unicode=True), cases) == list(
        cases.values()
    )


def test_only_texts_of_over_fifty_words_are_kept(spark):
    texts = make_lines(spark, ["w " * 50, "w " * 50 + "--", "W " * 51, "", None])
    assert collect_rows(normalize(texts).select("n_words", "kept")) == [
        (50, False),
        (50, False),
        (51, True),
        (0, False),
        (0, False),
    ]
    assert collect_rows(prepare(texts)) == [(2, " ".join("w" * 51))]
    assert prepare(texts, min_words=49).count() == 3


def test_tokens_are_split_on_single_spaces(spark):
    cases = {
        "a  b ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        " ": [],
        None: [],
        "a\tb\t": ["a\tb\t"],
    }
    assert evaluate(spark, tokens, cases) == list(cases.values())


def test_terms_hash_to_known_buckets(spark):
    cases = {
        "": 1035612,
        "a": 489554,
        "the": 890270,
        "pizza": 814255,
        "café": 173620,
        "eati": 21312,
        "jarr": 21312,
    }
    assert evaluate(spark, bucket_of, cases) == list(cases.values())


@pytest.mark.parametrize("num_features", [0, 2**31])
def test_rejects_out_of_range_num_features(spark, num_features):
    with pytest.raises(ValueError, match="num_features"):
        bucket_of(col("text"), num_features)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(st.characters(codec="utf-8") | st.just(" ")), min_size=20))
def test_token_buckets_match_reference_for_arbitrary_text(spark, texts):
    assert evaluate(spark, token_buckets, texts) == [
        list(map(brute.bucket_of, brute.tokens(text))) for text in texts
    ]


@pytest.mark.parametrize("long_every", [1, 25])
def test_sample_reviews_matches_full_sort_regardless_of_filter_selectivity(
    spark, long_every
):
    rows = [
        (review_id, "w " * (51 if review_id % long_every == 0 else 5))
        for review_id in range(400)
    ]
    reviews = create_local_df(spark, rows + rows[:50], "review_id bigint, text string")
    expected = sorted(range(0, 400, long_every), key=brute.draw)[:10]
    assert sorted(collect_rows(sample_reviews(reviews, 10).drop("text"))) == list(
        enumerate(expected, 1)
    )
