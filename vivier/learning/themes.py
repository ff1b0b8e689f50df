"""Extract work-related themes from job descriptions with a topic model.

On unfiltered job adverts, a topic model picks up boilerplate: perks, company blurbs and contract
terms. Unlike words about the work itself, these are distributed evenly across roles. The vocabulary
is therefore restricted to words that discriminate between roles, excluding known skills and the
employer's name, before latent Dirichlet allocation (LDA) is fitted.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.functions.text import concat_lower
from vivier.learning.common import token_hasher
from vivier.learning.roles import with_role
from vivier.operators.harmonize import get_latest_versions
from vivier.relational.lookups import look_up
from vivier.relational.rows import row_count
from vivier.rules import DEFAULT_RULES, Rules
from vivier.scratch import stage
from vivier.sources.warehouse import Warehouse

# Words are hashed into this many features, which fixes the model size without dropping any word.
NB_FEATURES = 2**15
WORDS_PER_LABEL = 5

# Minimum number of distinct texts a word must appear in, regardless of corpus size.
MIN_TEXTS = 3

# Minimum information gain of a word, as a fraction of role entropy, and the smoothing pseudo-count
# of role-neutral texts that limits the effect of chance associations.
MIN_GAIN, PRIOR_TEXTS = 0.1, 5

# Number of optimizer iterations, each a full pass over the texts.
STEPS = 12

# Fallback theme for an offer whose description has no word in the vocabulary.
NO_THEME, NO_THEME_LABEL = -1, "sans thème"


def description_themes(
    warehouse: Warehouse,
    observations: DataFrame,
    nb_themes: int = 8,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per offer and theme, with the theme's ``label``. Weights sum to 1 per offer.

    The model is saved as ``description_themes``, and its top words as the ``theme_words`` report.
    """
    text = F.regexp_replace(concat_lower("description"), "<[^<>]*>", " ")
    terms = F.array_except(
        _extract_long_words(text), _extract_long_words(concat_lower("entreprise_nom"))
    )
    offers = get_latest_versions(observations).select(
        "id", "intitule", terms.alias("words")
    )
    offers = stage(offers, "descriptions")
    vocabulary = _select_informative_words(with_role(offers), rules)
    if vocabulary.isEmpty():
        return _explode_theme_weights(
            offers.withColumn("mix", F.array(F.lit(0.0))), labels=[]
        )

    offer_words = offers.select("id", F.explode("words").alias("word"))
    offer_words = look_up(offer_words, vocabulary, ["word"], "id").groupBy("id")
    texts = offer_words.agg(F.collect_list("word").alias("words"))
    vectors = stage(
        token_hasher("words", NB_FEATURES).transform(texts).drop("words"), "vectors"
    )
    # Full-batch updates have no sampling noise, so the learning rate does not need to decay.
    lda = LDA(
        k=nb_themes, maxIter=STEPS, subsamplingRate=1.0, learningDecay=1e-6, seed=1
    )
    model = lda.fit(vectors)
    model.save(warehouse.new_model_path("description_themes"))
    labels = _describe_themes(warehouse, model.describeTopics(), vocabulary, nb_themes)
    distributions = model.transform(vectors).select(
        "id", vector_to_array("topicDistribution").alias("mix")
    )
    return _explode_theme_weights(offers.join(distributions, "id", "left"), labels)


def _extract_long_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]{3,}"), 0)


def _explode_theme_weights(distributions: DataFrame, labels: list[str]) -> DataFrame:
    """Explode ``mix`` into one row per theme. Offers without weights get one ``NO_THEME`` row."""
    has_theme = F.array_max("mix") > 0
    weights = F.when(has_theme, F.col("mix")).otherwise(F.array(F.lit(1.0)))
    label = F.get(F.lit(labels).cast("array<string>"), "theme")
    return (
        distributions.select("*", F.posexplode(weights).alias("place", "weight"))
        .withColumn("theme", F.when(has_theme, F.col("place")).otherwise(NO_THEME))
        .select(
            "id",
            "theme",
            F.coalesce(label, F.lit(NO_THEME_LABEL)).alias("label"),
            "weight",
        )
    )


def _select_informative_words(offers: DataFrame, rules: Rules) -> DataFrame:
    """Return a staged table of the words that predict a text's role, with their ``nb_texts``.

    A word's information gain is a leave-one-out estimate of how much better it predicts roles than
    the overall role distribution does. With a single role, every word meets the gain threshold.
    Texts are deduplicated per role, since reposts add no evidence.
    """
    stop_words = [word for skill in rules.skills for word in skill.lower().split()]
    for language in ("french", "english"):
        stop_words += StopWordsRemover.loadDefaultStopWords(language)

    count = F.col("count")
    share = F.col("share")
    num_texts = F.col("nb_texts")
    texts = stage(offers.select("role", "words").distinct(), "texts")
    shares = (
        texts.groupBy("role")
        .count()
        .select("role", (count / row_count(texts)).alias("share"))
    )
    shares = stage(shares, "role-shares")
    entropy = shares.agg(-F.sum(share * F.log(share))).scalar()

    role_words = texts.select("role", F.explode("words").alias("word"))
    counts = (
        role_words.filter(~F.col("word").isin(stop_words))
        .groupBy("role", "word")
        .count()
    )
    evidence = F.sum(count * F.log((count - 1) / share + PRIOR_TEXTS)).alias("evidence")
    word_stats = look_up(counts, shares, ["role"], "word", census="share").groupBy(
        "word"
    )
    word_stats = word_stats.agg(F.sum(count).alias("nb_texts"), evidence)
    gain = F.col("evidence") / num_texts - F.log(num_texts - 1 + PRIOR_TEXTS)
    is_informative = (num_texts >= MIN_TEXTS) & (gain + 1e-9 >= MIN_GAIN * entropy)
    return stage(word_stats.filter(is_informative).drop("evidence"), "vocabulary")


def _describe_themes(
    warehouse: Warehouse, topics: DataFrame, vocabulary: DataFrame, nb_themes: int
) -> list[str]:
    """Write each theme's top words, and return the theme labels in order.

    On a hash collision, the feature is named after its most frequent word.
    """
    single_word_docs = vocabulary.withColumn("words", F.array("word"))
    feature_index = F.unwrap_udt("features")["indices"][0].alias("termIndices")
    feature_names = (
        token_hasher("words", NB_FEATURES)
        .transform(single_word_docs)
        .groupBy(feature_index)
    )
    feature_names = feature_names.agg(
        F.max(F.struct("nb_texts", "word"))["word"].alias("word")
    )
    terms = topics.select("topic", F.inline(F.arrays_zip("termIndices", "termWeights")))
    theme_words = terms.join(feature_names, "termIndices").select(
        "topic", "word", "termWeights"
    )
    theme_words = warehouse.report("theme_words").write(
        theme_words.toDF("theme", "word", "weight")
    )
    rows = sorted(theme_words.collect(), key=lambda row: (-row.weight, row.word))
    return [
        ", ".join([row.word for row in rows if row.theme == theme][:WORDS_PER_LABEL])
        for theme in range(nb_themes)
    ]
