"""License notice detection with a paragraph classifier, using only DataFrame operations.

A multinomial logistic regression on word n-grams classifies each paragraph as ordinary text, a license family from the
catalog, or an unknown license. A holdout set calibrates the probabilities and the threshold below which a predicted
family is reported as unknown. A prediction is confirmed if the paragraph also matches one of the family's templates.
When a sentence spans several paragraphs, as with hard-wrapped lines, they are also classified together as one passage.
"""

import random
import re
import zlib
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.functions.columns import named
from tickerpress.llm.license_catalog import (
    FAMILIES,
    IDENTIFIER_TEMPLATES,
    NAME_TEMPLATES,
    NEGATIVE_EXAMPLES,
    UNLISTED_LICENSES,
    LicenseFamily,
)
from tickerpress.llm.staging import stage_lookup, stage
from tickerpress.llm.tables import create_literal_df

NONE, UNKNOWN = "none", "unknown"
CLASSES = (NONE, UNKNOWN, *FAMILIES)

# N-grams made up only of numbers and stop words carry no license signal, so they are excluded from the features.
_STOP_WORD_PATTERN = r"(\d+|a|an|and|are|as|at|be|by|for|from|in|is|it|of|on|or|that|the|this|to|was|with|der|und|los)"
_ONLY_STOP_WORDS_PATTERN = f"^{_STOP_WORD_PATTERN}( {_STOP_WORD_PATTERN})*$"
_SENTENCE_END_PATTERN = r"[.!?][^\p{L}\p{N}.!?]*+$"
# Bigrams from the license boilerplate, used to keep multi-sentence boilerplate in a single passage.
_WORDING_BIGRAMS = sorted(
    {
        " ".join(pair)
        for family in FAMILIES.values()
        for text in family.wording
        for pair in pairwise(re.findall(r"[^\W_]+", text.lower()))
    }
)
_WORDING_VARIANTS = 12
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0)
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class LicenseModel:
    """A trained and calibrated license classifier.

    ``weights`` has one row per n-gram, up to ``max_features``. ``templates`` has one row per family.
    """

    weights: DataFrame
    intercepts: list[float]
    cue_words: list[str]
    temperature: float
    min_probability: float
    templates: DataFrame


def _tokenize(paragraph: Column) -> Column:
    normalized = F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams, bigrams and trigrams."""
    ngrams = [
        F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, n), " "))
        for n in (2, 3)
    ]
    return F.array_distinct(F.concat(words, *ngrams))


def _add_ngram_features(paragraphs: DataFrame) -> DataFrame:
    ngrams = F.filter(
        _extract_ngrams(F.col("words")),
        lambda ngram: ~ngram.rlike(_ONLY_STOP_WORDS_PATTERN),
    )
    return (
        paragraphs.withColumn("words", _tokenize(F.col("paragraph")))
        .withColumn("grams", ngrams)
        .drop("words")
    )


def _render_notices(family: LicenseFamily) -> list[tuple[str, str]]:
    """Render a family's names and identifiers with their templates, returning ``(name, notice)`` pairs."""
    groups = (family.names, NAME_TEMPLATES), (
        family.identifiers,
        IDENTIFIER_TEMPLATES * 3,
    )
    return [
        (name, template.format(name))
        for names, templates in groups
        for name in names
        for template in templates
    ]


def _build_catalog_examples() -> list[tuple[str, str, bool]]:
    """Build ``(paragraph, class, held_out)`` examples. All examples of an unknown license go in the same split."""
    rng = random.Random(0)

    def is_holdout(text: str) -> bool:
        return zlib.crc32(text.encode()) % _HOLDOUT_MODULUS == 0

    def augment(text: str, family: str) -> list[tuple[str, str, bool]]:
        """Return examples for the text and for variants with a sixth of its lowercase words dropped.

        Capitalized words are kept because names determine the family.
        """
        words = text.split()
        lowercase_indices = [i for i, word in enumerate(words) if word.islower()]
        dropouts = [
            rng.sample(lowercase_indices, len(lowercase_indices) // 6)
            for _ in range(_WORDING_VARIANTS)
        ]
        variants = [
            " ".join(word for i, word in enumerate(words) if i not in dropped)
            for dropped in dropouts
        ]
        return [
            (variant, family, variant != text and is_holdout(variant))
            for variant in (text, *variants)
        ]

    examples = [
        (text, UNKNOWN, is_holdout(name))
        for name, text in _render_notices(UNLISTED_LICENSES)
    ]
    for label, family in FAMILIES.items():
        examples += [
            (text, label, name in family.names and is_holdout(text))
            for name, text in _render_notices(family)
        ]
        examples += [
            example for text in family.wording for example in augment(text, label)
        ]
    # Add negative examples so that license vocabulary used out of context is classified as ordinary text.
    words = sorted(
        {
            word
            for text, _, _ in examples
            for word in text.replace("-", " ").split()
            if word.isalpha()
        }
    )
    negatives = [
        " and the ".join([word, *rng.sample(words, num_extra)])
        for word in words
        for num_extra in (0, 1, 3)
    ]
    examples += [(text, NONE, " " in text and is_holdout(text)) for text in negatives]
    return examples + [
        example for text in NEGATIVE_EXAMPLES for example in augment(text, NONE)
    ]


def _build_family_templates(spark: SparkSession) -> DataFrame:
    texts = [
        (label, text.removeprefix("the ").removeprefix("a "))
        for label, family in FAMILIES.items()
        for text in (
            *family.names,
            *family.wording,
            *family.phrases,
            *(
                template.format(identifier)
                for identifier in family.identifiers
                for template in IDENTIFIER_TEMPLATES
            ),
        )
    ]
    ngram_hashes = F.transform("grams", lambda ngram: F.xxhash64(ngram))
    features = _add_ngram_features(
        create_literal_df(spark, texts, "family string, paragraph string")
    )
    return stage(
        features.groupBy("family").agg(F.collect_list(ngram_hashes).alias("templates"))
    )


def _top_probability(
    logits: Column, temperature: float, logit: Column | None = None
) -> Column:
    """Return the temperature-scaled softmax probability of ``logit``, which defaults to the largest logit."""
    target_logit = F.array_max(logits) if logit is None else logit
    return 1 / F.aggregate(
        logits, F.lit(0.0), lambda acc, x: acc + F.exp((x - target_logit) / temperature)
    )


def _top_class(logits: Column) -> Column:
    return F.element_at(
        F.lit(list(CLASSES)), F.array_position(logits, F.array_max(logits)).cast("int")
    )


def _calibrate(holdout: DataFrame, false_positive_rate: float) -> tuple[float, float]:
    """Return the temperature that minimizes log loss and the probability threshold for ``false_positive_rate``."""
    logits = F.col("logits")
    losses = [
        -F.avg(F.log(_top_probability(logits, t, F.get(logits, "label")) + 1e-12))
        for t in _TEMPERATURES
    ]
    _, temperature = min(zip(holdout.agg(*losses).first(), _TEMPERATURES))
    family_score = F.when(
        _top_class(logits).isin(*FAMILIES), _top_probability(logits, temperature)
    ).otherwise(0.0)
    negatives = holdout.where(F.col("family").isin(NONE, UNKNOWN))
    return temperature, max(
        0.5,
        negatives.agg(F.percentile(family_score, 1 - false_positive_rate)).first()[0],
    )


def train_license_model(
    spark: SparkSession,
    labelled: DataFrame | None = None,
    max_labelled: int = 20_000,
    max_features: int = 20_000,
    false_positive_rate: float = 0.01,
) -> LicenseModel:
    """Fit and calibrate the classifier on paragraphs generated from the catalog.

    ``labelled`` supplies optional extra ``(paragraph, family)`` rows, sampled by hash down to ``max_labelled``. Rows
    with a null or a family outside :data:`CLASSES` are ignored. ``false_positive_rate`` is the fraction of held-out
    ordinary text and unknown licenses that may be misclassified as a known family before template matching.
    """
    examples = create_literal_df(
        spark,
        _build_catalog_examples(),
        "paragraph string, family string, held_out boolean",
    )
    if labelled is not None:
        valid = (
            labelled.select("paragraph", "family")
            .dropna()
            .where(F.col("family").isin(*CLASSES))
            .distinct()
        )
        sample = valid.orderBy(F.xxhash64("paragraph", "family")).limit(max_labelled)
        examples = examples.unionByName(
            sample.withColumn("held_out", F.crc32("paragraph") % _HOLDOUT_MODULUS == 0)
        )
    label = (F.array_position(F.lit(list(CLASSES)), F.col("family")) - 1).cast("int")
    examples = stage(_add_ngram_features(examples).withColumn("label", label))

    training = examples.where(~F.col("held_out"))
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=max_features, binary=True
    )
    vectorizer = vectorizer.fit(training)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    model = estimator.fit(vectorizer.transform(training))
    predictions = model.transform(vectorizer.transform(examples.where("held_out")))
    holdout = stage(
        predictions.select(
            "family", "label", vector_to_array("rawPrediction").alias("logits")
        )
    )

    vocabulary = vectorizer.vocabulary
    rows = list(zip(vocabulary, model.coefficientMatrix.toArray().T.round(6).tolist()))
    weights = create_literal_df(
        spark, rows, "gram string, weights array<double>"
    ).withColumn("gram", F.xxhash64("gram"))
    cue_words = sorted(ngram for ngram in vocabulary if " " not in ngram)
    calibration = _calibrate(holdout, false_positive_rate)
    return LicenseModel(
        stage(weights),
        model.interceptVector.tolist(),
        cue_words,
        *calibration,
        _build_family_templates(spark),
    )


def _group_into_passages(texts: DataFrame, separator: str) -> DataFrame:
    """Group consecutive paragraphs that continue one another into passages, one row per passage.

    ``paragraphs`` holds the tokenized paragraphs, and ``before`` is the number of paragraphs preceding the passage.
    """
    paragraphs = F.col("paragraphs")
    bounds = F.col("bounds")

    def is_boundary(i: Column) -> Column:
        prev_word = F.try_element_at(F.get(paragraphs, i - 1), F.lit(-1))
        next_word = F.get(F.get(paragraphs, i), 0)
        bigram = F.concat(prev_word, F.lit(" "), next_word)
        return bigram.isNull() | (
            F.get("parts", i - 1).rlike(_SENTENCE_END_PATTERN)
            & ~bigram.isin(_WORDING_BIGRAMS)
        )

    def build_passage(end: Column, i: Column) -> Column:
        start = F.get(bounds, i)
        return F.struct(
            start.alias("before"),
            F.slice(paragraphs, start + 1, end - start).alias("paragraphs"),
        )

    return (
        texts.select("document", F.split("text", separator).alias("parts"))
        .withColumn("paragraphs", F.transform("parts", _tokenize))
        .withColumn(
            "bounds",
            F.filter(F.sequence(F.lit(0), F.array_size(paragraphs)), is_boundary),
        )
        .select(
            "document", F.inline(F.transform(F.array_remove(bounds, 0), build_passage))
        )
    )


def _classify_paragraphs(
    texts: DataFrame, model: LicenseModel, separator: str
) -> DataFrame:
    """Return each paragraph's ``logits`` and in-vocabulary ``grams``, omitting paragraphs with no vocabulary words.

    ``number`` is the 1-based position within a passage. A multi-paragraph passage also gets its own row, numbered 0.
    """
    words = F.col("words")
    passage_words = F.when(F.array_size("paragraphs") > 1, F.flatten("paragraphs"))
    matched = (
        _group_into_passages(texts, separator)
        .select(
            "document",
            "before",
            F.posexplode(F.concat(F.array(passage_words), "paragraphs")).alias(
                "number", "words"
            ),
        )
        .where(F.exists(words, lambda word: word.isin(model.cue_words)))
        .select(
            "document",
            "before",
            "number",
            F.explode_outer(_extract_ngrams(words)).alias("gram"),
        )
        .withColumn("gram", F.xxhash64("gram"))
        .join(F.broadcast(model.weights), "gram")
    )
    # Compute the sum as mean * distinct n-gram count so that duplicate input rows do not inflate it.
    ngrams = F.collect_set("gram")
    logits = [
        F.avg(F.col("weights")[i]) * F.size(ngrams) + bias
        for i, bias in enumerate(model.intercepts)
    ]
    return matched.groupBy("document", "before", "number").agg(
        F.array(*logits).alias("logits"), ngrams.alias("grams")
    )


def _merge_passage_findings(
    passage_finding: Column, paragraph_findings: Column
) -> Column:
    """Return the paragraph findings, replacing unconfirmed ones with the passage finding if it confirms a new family."""
    confirmed = F.filter(paragraph_findings, lambda finding: finding.confirmed)
    adds_family = passage_finding.confirmed & ~F.array_contains(
        confirmed.family, passage_finding.family
    )
    return F.when(adds_family, F.concat(F.array(passage_finding), confirmed)).otherwise(
        paragraph_findings
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_overlap: float = 0.75,
    separator: str = "\n",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``license``, confirmed ``families`` and supporting ``findings``.

    Texts are split into paragraphs on the ``separator`` regex, and each paragraph is classified in full. A finding
    contains the 1-based ``paragraph`` number, the ``family`` or :data:`UNKNOWN`, the ``probability``, the highest
    fraction of any template's n-grams found in the paragraph (``overlap``), and whether that fraction is at least
    ``min_overlap`` (``confirmed``). ``license`` is the family of the first confirmed finding, :data:`UNKNOWN` if there
    are only unconfirmed findings, or :data:`NONE` if there are no findings.

    Consecutive paragraphs form a passage until one has no words or ends a sentence outside license boilerplate.
    Passages are classified like paragraphs, so notices are detected regardless of line wrapping. If a passage confirms
    a family that none of its paragraphs does, its finding takes the first paragraph's number and replaces their
    unconfirmed findings.

    Null and empty texts have no findings. Rows with a null or duplicate id are each classified by their own text. Other
    columns are ignored, and empty input returns no rows.
    """
    doc_key = F.struct(
        named(id_col).alias("id"), F.xxhash64(named(text_col)).alias("version")
    )
    texts = docs.select(doc_key.alias("document"), named(text_col).alias("text"))
    probability = F.round(_top_probability(F.col("logits"), model.temperature), 4)
    predicted_family = F.when(
        F.col("probability") > model.min_probability, F.col("top")
    ).otherwise(UNKNOWN)
    overlaps = F.transform(
        "templates",
        lambda ngrams: F.size(F.array_intersect(ngrams, "grams")) / F.size(ngrams),
    )
    finding = F.struct(
        (F.col("before") + F.greatest("number", F.lit(1))).alias("paragraph"),
        "family",
        "probability",
        "overlap",
        (F.col("overlap") >= min_overlap).alias("confirmed"),
    )
    is_passage = F.col("number") == 0
    passage_finding = F.max(F.when(is_passage, finding))
    paragraph_findings = F.sort_array(F.collect_list(F.when(~is_passage, finding)))
    passage = F.struct(
        "before",
        _merge_passage_findings(F.col("whole"), F.col("own")).alias("findings"),
    )
    findings_lookup = stage_lookup(
        _classify_paragraphs(texts, model, separator)
        .withColumns({"top": _top_class(F.col("logits")), "probability": probability})
        .where(F.col("top") != NONE)
        .withColumn("family", predicted_family)
        .join(F.broadcast(model.templates), "family", "left")
        .withColumn("overlap", F.coalesce(F.array_max(overlaps), F.lit(0.0)))
        .groupBy("document", "before")
        .agg(passage_finding.alias("whole"), paragraph_findings.alias("own"))
        .groupBy("document")
        .agg(
            F.flatten(F.sort_array(F.collect_list(passage)).findings).alias("findings")
        )
    )
    findings = F.coalesce("findings", F.array())
    families = F.array_distinct(F.filter(findings, lambda x: x.confirmed).family)
    detected_license = F.coalesce(
        F.get(families, 0), F.when(F.size(findings) > 0, UNKNOWN).otherwise(NONE)
    )
    return texts.join(findings_lookup.hinted, "document", "left").select(
        F.col("document.id").alias(id_col),
        detected_license.alias("license"),
        families.alias("families"),
        findings.alias("findings"),
    )
