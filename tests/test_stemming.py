"""Tests for the stemmer against known stems and a step-by-step reference implementation."""

import random

import pyarrow as pa

from tests import plain_stemmer
from tests.support import evaluate_expression
from tickerpress.functions.stemming import english_stem

EXPECTED_STEMS = dict(pair.split(":") for pair in """
    duties:duti planning:plan generously:generous say:say may:may news:news by:by as:as ties:tie cries:cri gas:gas
    gaps:gap kiwis:kiwi hoping:hope hopping:hop luxuriated:luxuri agreed:agre feed:feed dying:die skies:sky
    innings:inning proceeds:proceed consignment:consign consistency:consist consolatory:consolatori
    consolingly:consol conspicuously:conspicu conspiracy:conspiraci constable:constabl knackeries:knackeri
    knightly:knight knitting:knit knives:knive communication:communic generate:generat arsenal:arsenal
    controlling:control yearly:year enjoying:enjoy économies:économi 关税政策:关税政策
    """.split())


def test_known_stems(spark):
    assert (
        dict(
            zip(
                EXPECTED_STEMS,
                evaluate_expression(
                    spark, english_stem("x"), "string", list(EXPECTED_STEMS)
                ),
            )
        )
        == EXPECTED_STEMS
    )
    assert {word: plain_stemmer.stem(word) for word in EXPECTED_STEMS} == EXPECTED_STEMS


def test_matches_reference_stemmer_on_random_words(spark):
    rng = random.Random(1)
    suffixes = [*plain_stemmer.STEP_2, *plain_stemmer.STEP_3, *plain_stemmer.STEP_4]
    suffixes += "s ss us e l ll y bb at iz".split()
    inflections = [
        "",
        "",
        "",
        "s",
        "es",
        "ies",
        "ied",
        "ed",
        "eed",
        "ing",
        "ingly",
        "edly",
        "eedly",
        "ly",
        "y",
        "e",
    ]
    prefixes = [""] * 12 + [
        "gener",
        "gen",
        "commun",
        "commu",
        "arsen",
        "arse",
        "ars",
        "y",
        "inning",
        "sky",
    ]
    words = {
        rng.choice(prefixes)
        + "".join(rng.choices("aeiouyylstnbwxé𐐨", k=rng.randint(0, 5)))
        + "".join(rng.choices(suffixes, k=rng.randint(0, 2)))
        + rng.choice(inflections)
        for _ in range(60_000)
    }
    stems = (
        spark.createDataFrame(pa.table({"word": sorted(words)}))
        .select("word", english_stem("word"))
        .collect()
    )
    assert [
        (word, actual) for word, actual in stems if actual != plain_stemmer.stem(word)
    ] == []
